"""Helpers for running NumPy code in Spark tasks, with bounded text chunks and broadcast models."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, floor, lit, log2, make_valid_utf8

from haulscope.operators.skew import fits_broadcast

# A task's working memory is a small multiple of this or of its longest text, whichever is larger.
_CHUNK_BYTES = 4 * 1024 * 1024


def chunk_slices(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``chunk_bytes`` bytes each, without splitting a text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // chunk_bytes, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``chunk_bytes`` bytes of ``text``."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], chunk_bytes)
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like :func:`split_batches`, but coalesce small batches so only the last can be undersized."""
    buffer, buffered_bytes = [], 0
    for batch in split_batches(batches, chunk_bytes // 4 + 1):
        buffer.append(batch)
        buffered_bytes += batch["text"].nbytes
        if buffered_bytes >= chunk_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def broadcast_model[Model](spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model and return a function that tasks call to load it.

    The model's size must be bounded by its parameters.
    """
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(broadcast.value)


def most_frequent(df: DataFrame, limit: int, row_bytes: int = 0) -> pa.Table:
    """Collect the top rows by descending ``count``, to be broadcast while the rest are joined.

    The result has at most ``limit`` rows and fits within ``maxBroadcastBytes``, assuming
    ``row_bytes`` bytes of binary data per row.
    """
    condition, _ = most_frequent_condition(df, limit, row_bytes)
    return df.filter(condition).toArrow().sort_by([("count", "descending")])


def most_frequent_condition(
    df: DataFrame, limit: int, row_bytes: int = 0
) -> tuple[Column, int]:
    """Return the filter condition for :func:`most_frequent` and the number of rows it matches."""
    count_bin = floor(log2("count") * 8)
    num_selected, condition = 0, lit(False)
    for bin_id, bin_size in sorted(
        df.groupBy(count_bin).count().collect(), reverse=True
    ):
        num_rows = num_selected + bin_size
        fits = fits_broadcast(
            df.sparkSession, num_rows * len(df.columns), num_rows * row_bytes
        )
        if num_rows > limit or not fits:
            break
        num_selected = num_rows
        condition = count_bin >= bin_id
    return condition, num_selected


def with_score(
    docs: DataFrame, scorer: Callable[[pa.Array], np.ndarray], column: str
) -> DataFrame:
    """Apply ``scorer`` to each ``text`` and add the result as ``column``, without a shuffle."""
    load_scorer = broadcast_model(docs.sparkSession, scorer)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_scorer = load_scorer()
        for texts in batches:
            scores = np.zeros(len(texts))
            for chunk in chunk_slices(texts):
                scores[chunk] = local_scorer(texts[chunk])
            yield pa.array(scores)

    return docs.withColumn(column, score(make_valid_utf8("text")))
