"""Score text quality with random-indexing word vectors and a small calibrated network.

Random indexing (Kanerva et al., 2000) gives every word a sparse random *index vector*, here derived
from hashes of the word and of its shape. A word's *context vector* is the sum of the index vectors
of its neighbours over the whole corpus, and needs no labels. A word vector combines the two, a text
is represented by pooling its word vectors, and a two-layer network maps that to a logit. The logit
is calibrated by temperature scaling, fitted on held-out labels (Guo et al., 2017).

Context vectors are stored in a distributed table keyed by a 64-bit word hash. The vectors of the
most frequent words (the *head*) are broadcast, and the rest are shuffled once to each chunk of
texts that uses them. A large corpus is processed in several passes, each of which frees its
temporary disk space before the next starts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import ceil
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from haulscope.llm.columns import unique_column_name
from haulscope.llm.keys import assign_buckets, group_keys
from haulscope.llm.parcels import SHUFFLE_BLOCK_SCHEMA, RecordShuffler
from haulscope.llm.scratch import ScratchSpace, shuffle_cleanup, stored
from haulscope.llm.tasks import (
    rebatch,
    split_batches,
    most_frequent,
    broadcast_model,
    with_score,
)
from haulscope.llm.training import (
    Adam,
    ConstantScore,
    Weights,
    sample_labelled_texts,
    sigmoid,
)
from haulscope.llm.words import (
    TokenizedTexts,
    hash_strings_128,
    mix_bits,
    flatten_to_bytes,
)
from haulscope.session import overridden, get_shuffle_partitions

DIMENSIONS = 64
CONTEXT_RADIUS = 2

_HEAD_WORDS = 2**16
_CHUNK_BYTES = 8 * 1024 * 1024
_SAMPLE_BATCH_BYTES = 2 * 1024 * 1024
_BUCKETS_PER_PARTITION = 4
_NONZEROS_PER_HASH = 3
_CONTEXT_OFFSETS = [
    offset for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if offset
]

# The context contributions of this many tokens always fit in two signed base-256 digits.
_WORDS_PER_FLUSH = 127 * 256 // (len(_CONTEXT_OFFSETS) * 2 * _NONZEROS_PER_HASH)

_BUCKET_BYTES = 32 * 1024 * 1024
_WAVE_BYTES = 64 * 1024 * 1024
_MAX_SUM_PASSES = 2
_MAX_POOLING_PASSES = 6
_WORDS_AT_ONCE = 2**18

# A batch of this many vectors stays in the CPU cache while it is normalized or summed.
_VECTOR_BATCH_SIZE = 2**10

# Sums are shuffled as signed base-256 digits, one record per ``power``. Most words need only one.
_DIGIT_FIELDS = [("power", "u1"), ("digits", "i1", (DIMENSIONS,))]
_ENTRY_DTYPE = np.dtype(
    [("bucket", "<u4"), ("key", "<i8"), ("count", "<i8"), *_DIGIT_FIELDS]
)
_REQUEST_DTYPE = np.dtype(
    [("bucket", "<u4"), ("key", "<i8"), ("portion", "<i8"), ("code", "<u4")]
)
_RESPONSE_DTYPE = np.dtype(
    [("bucket", "<u4"), ("portion", "<i8"), ("code", "<u4"), *_DIGIT_FIELDS]
)

_SUMS_SCHEMA = "struct<key: long, count: long, sums: binary>"
_TOTALS_SCHEMA = f"{SHUFFLE_BLOCK_SCHEMA}, words long, frequent array<{_SUMS_SCHEMA}>"
_CHUNK_SCHEMA = (
    "address long, portion long, hashes array<long>, offsets binary, codes binary, "
    "marks binary, numbers binary, questions array<struct<address: long, parcel: binary>>"
)

# A word's shape is the set of character classes it contains. Any other byte counts as lowercase.
_CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, *punctuation)

_HIDDEN_SIZE = 32
_TRAINING_STEPS = 1500
_BATCH_SIZE = 128
_CALIBRATION_EVERY = 5

type QualityModel = ConstantScore | _Classifier


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 48 * 1024 * 1024,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all ``docs``, and the network on a sample of the labelled ones.

    ``labels`` has ``doc_id`` and ``label`` columns, where 1 means good quality. The sample holds at
    most ``max_rows`` untruncated texts and ``max_bytes`` in total, and a fifth of it is held out
    for calibration. Null labels are ignored and texts are deduplicated. If either class is missing,
    return a constant model that predicts the only label seen, or 0 if there are no labels.
    """
    spark = docs.sparkSession
    with shuffle_cleanup(spark):
        sample = sample_labelled_texts(docs, labels, max_rows, max_bytes)
    if not sample.has_both_classes():
        return ConstantScore(float(sample.labels.max(initial=0)))

    with ScratchSpace(spark) as scratch:
        texts = _materialize_texts(spark, scratch, sample.texts)
        vectors = _WordVectorLookup(docs)
        rows = (
            vectors.with_pooled(texts, "pooled", list, "array<double>")
            .drop("text")
            .toArrow()
        )
    pooled = np.vstack(rows.sort_by("number")["pooled"].to_numpy())
    mean = pooled.mean(axis=0)
    scale = pooled.std(axis=0) + 0.01
    features = _scale_features(pooled, mean, scale)

    held_out = np.zeros(len(features), bool)
    for label in (0, 1):
        held_out[np.flatnonzero(sample.labels == label)[1::_CALIBRATION_EVERY]] = True
    weights = _fit_network(
        features[~held_out], sample.labels[~held_out], np.random.default_rng(seed)
    )
    temperature = fit_temperature(
        _forward(weights, features[held_out])[1], sample.labels[held_out]
    )
    return _Classifier(vectors, _Network(mean, scale, weights, temperature))


def score_quality(
    docs: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Add the probability of label 1 to ``docs`` as ``column``, replacing any column of that name.

    Only ``text`` is read, without truncation. Null and empty texts are scored as having no words.
    All input rows are preserved.
    """
    if isinstance(model, ConstantScore):
        return with_score(docs, model, column)
    return model.vectors.with_pooled(docs, column, model.network, "double")


def compute_context_sums(
    docs: DataFrame, materialize: Callable[[DataFrame], DataFrame] = stored
) -> DataFrame:
    """Return each word's ``key``, ``count``, and the ``sums`` of its neighbours' index vectors.

    Use :func:`unpack_sums` to decode the sums. Each task pre-aggregates its own texts, and the
    partial sums are merged by bucket in parallel. Each pass adds a subset of the texts to the
    running totals and calls ``materialize`` on them, so every text is tokenized only once.
    """
    shuffler, blocks = _partial_sums(docs, _total_text_bytes(docs), materialize)
    return materialize(shuffler.deliver(blocks, _add_sums, _SUMS_SCHEMA))


def unpack_sums(sums: pa.Array) -> np.ndarray:
    """Decode binary ``sums``, packed as one or eight bytes per dimension, into an int64 matrix."""
    rows = np.empty((len(sums), DIMENSIONS), np.int64)
    for width in (1, 8):
        mask = pc.binary_length(sums).to_numpy() == width * DIMENSIONS
        values = flatten_to_bytes(sums.filter(mask))[0].view(f"<i{width}")
        rows[mask] = values.reshape(-1, DIMENSIONS)
    return rows


def index_vectors(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word keys and their index vectors' dimensions and signs, one row per nonzero."""
    keys, nonzeros = _encode_index_vectors(vocabulary)
    return keys, _decode_dimensions(nonzeros), _decode_signs(nonzeros).astype(np.int32)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes log loss, or return 1 if there are no labels.

    Labels are smoothed as in Platt (1999) to avoid overconfidence on a perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    candidates = np.geomspace(0.05, 20, 241)
    scaled = logits / candidates[:, None]
    return float(
        candidates[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


class _WordVectorLookup:
    """Distributed lookup table that joins texts to the context vectors of their words."""

    def __init__(self, docs: DataFrame):
        spark = docs.sparkSession
        total_bytes = _total_text_bytes(docs)
        with ScratchSpace(spark) as scratch:
            shuffler, blocks = _partial_sums(docs, total_bytes, scratch.stored)
            totals = scratch.stored(
                shuffler.deliver(
                    blocks, partial(_finalize_bucket, shuffler), _TOTALS_SCHEMA
                )
            )
            head = most_frequent(
                totals.select(inline("frequent")), _HEAD_WORDS, 8 * DIMENSIONS
            )
            num_buckets = ceil(
                totals.agg(zeroifnull(F.sum("words"))).first()[0] / _WORDS_AT_ONCE
            )
            self._post, entries = _rebucket_entries(
                shuffler, totals.drop("words", "frequent"), num_buckets
            )
            self._entries = stored(entries)
        contexts = np.empty((len(head), DIMENSIONS), np.float32)
        for start in range(0, len(head), _VECTOR_BATCH_SIZE):
            batch = slice(start, start + _VECTOR_BATCH_SIZE)
            contexts[batch] = _unit_vectors(
                unpack_sums(head["sums"][batch].combine_chunks())
            )
        self._fetch_keys = broadcast_model(spark, head["key"].to_numpy())
        self._contexts = spark.sparkContext.broadcast(contexts)

    def with_pooled(
        self, docs: DataFrame, column: str, finish: Callable, kind: str
    ) -> DataFrame:
        """Add a ``column`` of Spark type ``kind`` by applying ``finish`` to the pooled features."""
        total_bytes = _total_text_bytes(docs)
        num_passes = _num_passes(total_bytes, _MAX_POOLING_PASSES)
        splits = _split_into_passes(docs, total_bytes, num_passes)
        results = [
            self._pooled(split, total_bytes, num_passes, finish, kind)
            for split in splits
        ]

        with_placeholder = docs.withColumn(column, lit(None))
        hash_col = unique_column_name(with_placeholder, "hash")
        value_col = unique_column_name(with_placeholder, "value")
        values = reduce(DataFrame.union, results).toDF(hash_col, value_col)
        joined = docs.withColumn(hash_col, xxhash64("text")).join(
            values, hash_col, "left"
        )
        return joined.withColumn(column, col(value_col)).drop(hash_col, value_col)

    def _pooled(
        self, texts: DataFrame, size: int, num_passes: int, finish: Callable, kind: str
    ) -> DataFrame:
        """Compute ``value`` per text ``hash`` for one pass over a corpus of ``size`` bytes."""
        spark = texts.sparkSession
        entry_shuffler, entries = _rebucket_entries(
            self._post, self._entries, _num_buckets(spark, size)
        )
        request_shuffler = RecordShuffler(_REQUEST_DTYPE, entry_shuffler.buckets)
        response_shuffler = RecordShuffler(
            _RESPONSE_DTYPE,
            max(ceil(size / num_passes / _CHUNK_BYTES), _num_buckets(spark, 0)),
        )
        tokenize = partial(
            _tokenize_chunks, request_shuffler, response_shuffler, self._fetch_keys
        )
        indexed = texts.withColumn("row", monotonically_increasing_id())
        with ScratchSpace(spark) as scratch:
            # Materialize chunks before routing responses to them, so a retry cannot change their ids.
            chunks = scratch.stored(indexed.mapInArrow(tokenize, _CHUNK_SCHEMA))
            requests = chunks.select(inline("questions"))
            responses = request_shuffler.deliver_with(
                requests,
                entry_shuffler,
                entries,
                partial(_answer, response_shuffler),
                SHUFFLE_BLOCK_SCHEMA,
            )
            values = response_shuffler.deliver_to(
                responses,
                chunks.drop("questions"),
                partial(_pool_chunks, self._contexts, finish),
                f"hash long, value {kind}",
            )
            return stored(values.groupBy("hash").agg(F.min("value").alias("value")))


@dataclass(frozen=True)
class _Network:
    centre: np.ndarray
    spread: np.ndarray
    weights: Weights
    temperature: float

    def __call__(self, pooled: np.ndarray) -> np.ndarray:
        features = _scale_features(pooled, self.centre, self.spread)
        return sigmoid(_forward(self.weights, features)[1] / self.temperature)


@dataclass(frozen=True)
class _Classifier:
    vectors: _WordVectorLookup
    network: _Network


def _materialize_texts(
    spark: SparkSession, scratch: ScratchSpace, texts: pa.Array
) -> DataFrame:
    """Materialize texts with row numbers, sent in small Arrow batches to stay out of the plan."""
    pa.default_memory_pool().release_unused()
    indexed = pa.record_batch({"number": np.arange(len(texts)), "text": texts})
    batches = pa.Table.from_batches(split_batches([indexed], _SAMPLE_BATCH_BYTES))
    with overridden(spark, {"spark.sql.execution.arrow.localRelationThreshold": "0"}):
        return scratch.stored(spark.createDataFrame(batches))


def _total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]


def _num_buckets(spark: SparkSession, size: int) -> int:
    return max(
        ceil(size / _BUCKET_BYTES),
        get_shuffle_partitions(spark) * _BUCKETS_PER_PARTITION,
    )


def _num_passes(size: int, most: int) -> int:
    return min(size // _WAVE_BYTES + 1, most)


def _split_into_passes(docs: DataFrame, size: int, num_passes: int) -> list[DataFrame]:
    """Split ``docs`` by text hash into one DataFrame of ``hash`` and ``text`` per pass.

    Each pass keeps only a fraction of each partition, so small partitions are coalesced. A word's
    vector is shuffled once per chunk, so fuller chunks reduce shuffle volume.
    """
    texts = docs.select(xxhash64("text"), make_valid_utf8("text")).toDF("hash", "text")
    cores = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = cores * (size // (num_passes * cores * _BUCKET_BYTES) + 1)
    pass_id = pmod("hash", lit(num_passes))
    return [
        texts.where(pass_id == i).coalesce(num_partitions) for i in range(num_passes)
    ]


def _partial_sums(
    docs: DataFrame, size: int, materialize: Callable[[DataFrame], DataFrame]
) -> tuple[RecordShuffler, DataFrame]:
    """Return a shuffler and its shuffle blocks of partial word counts and context sums."""
    shuffler = RecordShuffler(_ENTRY_DTYPE, _num_buckets(docs.sparkSession, size))
    blocks, *remaining_passes = (
        split.mapInArrow(partial(_sum_neighbours, shuffler), SHUFFLE_BLOCK_SCHEMA)
        for split in _split_into_passes(docs, size, _num_passes(size, _MAX_SUM_PASSES))
    )
    for pass_blocks in remaining_passes:
        blocks = pass_blocks.union(
            materialize(
                shuffler.deliver(
                    blocks, partial(_send_totals, shuffler), SHUFFLE_BLOCK_SCHEMA
                )
            )
        )
    return shuffler, blocks


def _rebucket_entries(
    post: RecordShuffler, entries: DataFrame, buckets: int
) -> tuple[RecordShuffler, DataFrame]:
    """Return a shuffler and the entries, repartitioned if needed into at least ``buckets``."""
    if buckets <= post.buckets:
        return post, entries
    new_shuffler = RecordShuffler(_ENTRY_DTYPE, buckets)
    return new_shuffler, post.deliver(
        entries, partial(_send_by_key, new_shuffler), SHUFFLE_BLOCK_SCHEMA
    )


def _encode_index_vectors(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word keys and the encoded nonzeros of their index vectors.

    The encoded array, passed to other helpers as ``marks``, has one row per nonzero and one column
    per word. Each byte packs a sign and a dimension.
    """
    word_bytes, offsets = flatten_to_bytes(vocabulary)
    class_bits = np.ones(256, np.uint64)
    for bit, chars in enumerate(_CHARACTER_CLASSES):
        class_bits[list(chars.encode())] = 1 << bit
    shape_hashes = mix_bits(
        mix_bits(np.bitwise_or.reduceat(class_bits[word_bytes], offsets[:-1]))
    )

    keys, word_hashes = hash_strings_128(vocabulary)
    top_bytes = (
        hashes.astype(">u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :_NONZEROS_PER_HASH]
        .T.copy()
        for hashes in (word_hashes, shape_hashes)
    )
    return keys.view(np.int64), np.vstack([*top_bytes])


def _decode_dimensions(marks: np.ndarray) -> np.ndarray:
    return marks & (DIMENSIONS - 1)


def _decode_signs(marks: np.ndarray) -> np.ndarray:
    return marks.view(np.int8) >> 7 | 1


def _dense_index_vectors(marks: np.ndarray) -> np.ndarray:
    """Return dense index vectors, one row per word, plus a trailing row of zeros."""
    rows = np.zeros((marks.shape[1] + 1, DIMENSIONS), np.int8)
    for start in range(0, marks.shape[1], _VECTOR_BATCH_SIZE):
        batch = marks[:, start : start + _VECTOR_BATCH_SIZE]
        flat_indices = np.arange(batch.shape[1]) * DIMENSIONS + _decode_dimensions(
            batch
        )
        np.add.at(
            rows[start:].ravel(), flat_indices.ravel(), _decode_signs(batch).ravel()
        )
    return rows


def _sum_dtype(length: int) -> np.dtype:
    """Return the smallest dtype that can hold any sum of ``length`` signed bytes."""
    return np.min_scalar_type(-128 * length)


def _run_sums(
    get_rows: Callable[[np.ndarray], np.ndarray], offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and row sums of the runs delimited by ``offsets``, batched by length."""
    lengths = np.diff(offsets)
    by_length, group_offsets = group_keys(lengths.astype(np.uint64) << 32)
    for group_start, group_stop in pairwise(group_offsets.tolist()):
        length = int(lengths[by_length[group_start]])
        batch_size, dtype = ceil(2 * _VECTOR_BATCH_SIZE / length), _sum_dtype(length)
        position_batches = _split_into_batches(np.arange(length)[:, None])
        for start in range(group_start, group_stop, batch_size):
            runs = by_length[start : min(start + batch_size, group_stop)]
            if length == 1:
                yield runs, get_rows(offsets[runs])
            else:
                sums = (
                    get_rows(offsets[runs] + positions).sum(axis=0, dtype=dtype)
                    for positions in position_batches
                )
                yield runs, reduce(np.add, sums)


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return [
        values[n : n + _VECTOR_BATCH_SIZE]
        for n in range(0, len(values), _VECTOR_BATCH_SIZE)
    ]


def _sum_neighbours(
    post: RecordShuffler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _CHUNK_BYTES):
        words = TokenizedTexts.of(batch["text"])
        if len(words.codes):
            yield _send_by_key(post, _concat_entries([*_neighbour_entries(words)]))


def _neighbour_entries(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield entries with each word's count and context sums.

    Sums accumulate in int16. Words that could overflow are flushed to int64 after every batch.
    """
    keys, nonzeros = _encode_index_vectors(words.vocabulary)
    counts = np.bincount(words.codes)
    frequent = np.flatnonzero(counts > _WORDS_PER_FLUSH)
    sums = np.zeros((len(keys) + 1, DIMENSIONS), np.int16)
    frequent_sums = np.zeros((len(frequent), DIMENSIONS), np.int64)
    for updates in _neighbour_updates(words, nonzeros):
        for flat_indices, signs in updates:
            np.add.at(sums.ravel(), flat_indices, signs)
        frequent_sums += sums.take(frequent, axis=0)
        sums[frequent] = 0

    def build_entries(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        records = _entries(keys[codes], rows)
        records["count"][: len(codes)] = counts[codes]
        return records

    # Sort by count, since entries with similar counts compress better together.
    by_count = np.argsort(
        np.minimum(counts, _WORDS_PER_FLUSH + 1).astype(np.int16), kind="stable"
    )
    for codes in _split_into_batches(by_count[: len(keys) - len(frequent)]):
        yield build_entries(codes, sums.take(codes, axis=0))
    yield build_entries(frequent, frequent_sums)


def _neighbour_updates(
    words: TokenizedTexts, marks: np.ndarray
) -> Iterator[list[tuple[np.ndarray, ...]]]:
    """Yield the flat indices and signs to add to the sums, per token batch and context offset."""
    # Separate texts with a padding token whose nonzeros cancel out.
    padded_codes = np.insert(
        words.codes, words.offsets.repeat(CONTEXT_RADIUS), marks.shape[1]
    )
    nonzeros_by_word = np.vstack(
        [marks.T, np.uint8([0, 128]).repeat(_NONZEROS_PER_HASH)]
    ).copy()
    shifts = [(CONTEXT_RADIUS + offset) * len(marks) for offset in _CONTEXT_OFFSETS]
    for start in range(0, len(padded_codes), _WORDS_PER_FLUSH):
        codes = padded_codes[start : start + _WORDS_PER_FLUSH + 2 * CONTEXT_RADIUS]
        nonzeros = nonzeros_by_word.take(codes, axis=0).ravel()
        dimensions, signs = _decode_dimensions(nonzeros).astype(np.intp), _decode_signs(
            nonzeros
        ).astype(np.int16)
        row_offsets = (codes[CONTEXT_RADIUS:-CONTEXT_RADIUS] * DIMENSIONS).repeat(
            len(marks)
        )
        yield [
            (
                row_offsets + dimensions[n : n + len(row_offsets)],
                signs[n : n + len(row_offsets)],
            )
            for n in shifts
        ]


def _entries(keys: np.ndarray, sums: np.ndarray, power: int = 0) -> np.ndarray:
    """Encode sums in base 256: every word's lowest digits first, then any higher-order digits."""
    records = np.zeros(len(keys), _ENTRY_DTYPE)
    low_digits = sums.astype(np.int8)
    records["key"], records["power"], records["digits"] = keys, power, low_digits
    overflow = low_digits != sums
    if not overflow.any():
        return records
    has_carry = overflow.any(axis=1)
    return _concat_entries(
        [
            records,
            _entries(
                keys[has_carry],
                (sums[has_carry] - low_digits[has_carry]) >> 8,
                power + 1,
            ),
        ]
    )


def _concat_entries(parts: list[np.ndarray]) -> np.ndarray:
    # Concatenate raw bytes: NumPy copies structured arrays field by field, which is far slower.
    return np.concatenate([part.view(np.uint8) for part in parts]).view(_ENTRY_DTYPE)


def _send_by_key(post: RecordShuffler, records: np.ndarray) -> pa.RecordBatch:
    records = np.require(records, requirements="W")
    records["bucket"] = assign_buckets(records["key"], post.buckets)
    return post.send(records)


def _totals(records: np.ndarray) -> np.ndarray:
    """Aggregate entries to one per key and power, carrying up from the lowest digit."""
    power = int(records["power"].min())
    is_lowest = records["power"] == power
    low_indices = np.flatnonzero(is_lowest)
    keys = records["key"][low_indices]
    order, offsets = group_keys(keys.view(np.uint64))
    keys, low_indices = keys[order[offsets[:-1]]], low_indices[order]
    sums = np.empty((len(keys), DIMENSIONS), _sum_dtype(np.diff(offsets).max()))
    for key_indices, rows in _run_sums(
        lambda places: records.take(low_indices[places])["digits"], offsets
    ):
        sums[key_indices] = rows

    totals, carries = np.split(_entries(keys, sums, power), [len(keys)])
    totals["count"] = np.add.reduceat(records["count"][low_indices], offsets[:-1])
    higher_entries = _concat_entries(
        [carries, records.take(np.flatnonzero(~is_lowest))]
    )
    return (
        _concat_entries([totals, _totals(higher_entries)])
        if len(higher_entries)
        else totals
    )


def _decode_sums(records: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Reconstruct sums from base-256 digits. ``places`` gives each record's output row."""
    sums = np.zeros((places.max(initial=-1) + 1, DIMENSIONS), np.int64)
    for power in range(records["power"].max(initial=0) + 1):
        indices = np.flatnonzero(records["power"] == power)
        sums[places[indices]] += (
            records.take(indices)["digits"].astype(np.int64) << 8 * power
        )
    return sums


def _send_totals(post: RecordShuffler, records: np.ndarray) -> pa.RecordBatch:
    return _send_by_key(post, _totals(records))


def _add_sums(records: np.ndarray) -> pa.RecordBatch:
    totals = _totals(records)
    keys, first_indices, inverse = np.unique(
        totals["key"], return_index=True, return_inverse=True
    )
    counts = totals["count"][first_indices]
    sums = _decode_sums(totals, inverse)
    sums_int8 = sums.astype(np.int8)
    packed = sums_int8.view(f"V{DIMENSIONS}").ravel().tolist()
    for row in np.flatnonzero((sums_int8 != sums).any(axis=1)):
        packed[row] = sums[row].tobytes()
    return pa.record_batch(
        {"key": keys, "count": counts, "sums": pa.array(packed, pa.binary())}
    )


def _finalize_bucket(post: RecordShuffler, records: np.ndarray) -> pa.RecordBatch:
    """Return one row with a bucket's aggregated block, vocabulary size and most frequent words.

    ``frequent`` lists the broadcast candidates, about twice the bucket's share of the head. They
    also remain in the block, so the selection only affects whether a vector is broadcast or
    shuffled.
    """
    totals = _totals(records)
    num_candidates = 2 * ceil(_HEAD_WORDS / post.buckets)
    keys = totals["key"][np.argsort(-totals["count"], kind="stable")[:num_candidates]]
    frequent = _add_sums(totals[np.isin(totals["key"], keys)]).to_struct_array()
    return (
        _send_by_key(post, totals)
        .append_column("words", pa.array([np.count_nonzero(totals["count"])]))
        .append_column(
            "frequent", pa.ListArray.from_arrays([0, len(frequent)], frequent)
        )
    )


def _unit_vectors(sums: np.ndarray) -> np.ndarray:
    rows = sums.astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1)


def _chunk_buckets(answers: RecordShuffler, portions: np.ndarray) -> np.ndarray:
    return ((mix_bits(portions.astype(np.uint64)) >> 32) % answers.buckets).astype(
        np.int64
    )


def _tokenize_chunks(
    questions: RecordShuffler,
    answers: RecordShuffler,
    fetch_keys: Callable[[], np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize texts and yield one row per chunk.

    The ``numbers`` column holds each word's index in the broadcast head, and the ``questions``
    column holds lookup requests for the words that are not in it.
    """
    head = pd.Index(fetch_keys())
    for batch in rebatch(batches, _CHUNK_BYTES):
        words = TokenizedTexts.of(batch["text"])
        chunk_id = batch["row"][:1].to_numpy()
        keys, nonzeros = _encode_index_vectors(words.vocabulary)
        head_indices = head.get_indexer(keys)
        rare_codes = np.flatnonzero(head_indices < 0)
        records = np.empty(len(rare_codes), _REQUEST_DTYPE)
        records["key"], records["portion"], records["code"] = (
            keys[rare_codes],
            chunk_id,
            rare_codes,
        )
        requests = _send_by_key(questions, records).to_struct_array()
        yield pa.record_batch(
            {
                "address": _chunk_buckets(answers, chunk_id),
                "portion": chunk_id,
                "hashes": pa.ListArray.from_arrays([0, len(batch)], batch["hash"]),
                "offsets": [words.offsets.tobytes()],
                "codes": [words.codes.astype(np.min_scalar_type(len(keys))).tobytes()],
                "marks": [nonzeros.tobytes()],
                "numbers": [head_indices.astype(np.int32).tobytes()],
                "questions": pa.ListArray.from_arrays([0, len(requests)], requests),
            }
        )


def _answer(
    post: RecordShuffler, questions: np.ndarray, entries: np.ndarray
) -> pa.RecordBatch:
    request_keys, entry_keys = (
        pd.Index(records["key"].copy()) for records in (questions, entries)
    )
    request_indices, entry_indices = [], []
    for power in range(entries["power"].max(initial=0) + 1):
        candidates = np.flatnonzero(entries["power"] == power)
        matches = entry_keys[candidates].get_indexer(request_keys)
        request_indices.append(np.flatnonzero(matches >= 0))
        entry_indices.append(candidates[matches[matches >= 0]])
    questions, entries = questions.take(np.hstack(request_indices)), entries.take(
        np.hstack(entry_indices)
    )
    records = np.empty(len(questions), _RESPONSE_DTYPE)
    records["bucket"] = _chunk_buckets(post, questions["portion"])
    records["portion"], records["code"] = questions["portion"], questions["code"]
    records["power"], records["digits"] = entries["power"], entries["digits"]
    return post.send(records)


def _pool_chunks(
    head: Broadcast, finish: Callable, answers: np.ndarray, portions: pa.Table
) -> pa.Table:
    results = []
    for i in range(len(portions)):
        (row,) = portions.slice(i, 1).to_pylist()
        pooled = _pool_chunk(head.value, answers, row)
        results.append(pa.table({"hash": row["hashes"], "value": finish(pooled)}))
    return pa.concat_tables(results)


def _pool_chunk(head: np.ndarray, answers: np.ndarray, row: dict) -> np.ndarray:
    """Return the pooled features of each text in a chunk.

    The chunk's word vectors are the task's largest array, and are freed when this call returns.
    """
    # That array is too large to reuse memory fragments from earlier steps, so release them first.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    head_indices = np.frombuffer(row["numbers"], np.int32)
    nonzeros = np.frombuffer(row["marks"], np.uint8).reshape(2 * _NONZEROS_PER_HASH, -1)
    in_chunk = answers["portion"] == row["portion"]
    responses = answers if in_chunk.all() else answers.take(np.flatnonzero(in_chunk))
    row_indices, vectors, squared_norms = _word_vectors(
        _contexts(head, head_indices, responses), nonzeros
    )
    codes = row_indices.take(
        np.frombuffer(row["codes"], np.min_scalar_type(len(head_indices)))
    )
    words = TokenizedTexts(
        pa.nulls(len(head_indices)), codes, np.frombuffer(row["offsets"], np.int64)
    )
    return _pool(words, vectors, squared_norms)


def _contexts(
    head: np.ndarray, numbers: np.ndarray, responses: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of word codes with their context vectors.

    Vectors come from the broadcast ``head`` or the lookup ``responses``. Out-of-vocabulary words
    get a zero vector.
    """
    for codes in _split_into_batches(np.flatnonzero(numbers >= 0)):
        yield codes, head.take(numbers[codes], axis=0)

    digit_counts = np.bincount(responses["code"], minlength=len(numbers))
    response_indices = np.empty(len(numbers), np.intp)
    response_indices[responses["code"]] = np.arange(len(responses))
    for codes in _split_into_batches(np.flatnonzero(digit_counts == 1)):
        yield codes, _unit_vectors(responses.take(response_indices[codes])["digits"])

    multi_digit = responses.take(np.flatnonzero((digit_counts > 1)[responses["code"]]))
    codes, inverse = np.unique(multi_digit["code"], return_inverse=True)
    yield from zip(
        _split_into_batches(codes),
        map(_unit_vectors, _split_into_batches(_decode_sums(multi_digit, inverse))),
    )

    for codes in _split_into_batches(
        np.flatnonzero((numbers < 0) & (digit_counts == 0))
    ):
        yield codes, np.zeros((len(codes), DIMENSIONS), np.float32)


def _word_vectors(
    contexts: Iterator[tuple[np.ndarray, np.ndarray]], marks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's row index, the vectors in ``contexts`` order, and their squared norms."""
    vocab_size, stop = marks.shape[1], 0
    row_indices = np.empty(vocab_size, np.intp)
    squared_norms = np.empty(vocab_size, np.float32)
    vectors = np.empty((vocab_size, DIMENSIONS), np.float32)
    for codes, rows in contexts:
        start, stop = stop, stop + len(codes)
        rows += _dense_index_vectors(marks.take(codes, axis=1))[:-1] * np.float32(
            len(marks) ** -0.5
        )
        row_indices[codes], vectors[start:stop] = np.arange(start, stop), rows
        squared_norms[start:stop] = reduce(
            np.add, _transpose_in_place(rows**2, spare=rows)
        )
    return row_indices, vectors, squared_norms


def _transpose_in_place(rows: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """Transpose ``rows`` in place, moving four columns at a time for cache efficiency."""
    tiles = spare[: len(rows)].reshape(-1, len(rows), 4)
    tiles.view("V16")[..., 0] = rows.view("V16").T
    rows.reshape(-1, 4, len(rows))[:] = tiles.mT
    return rows.reshape(-1, len(rows))


class _VectorAccumulator:
    """Sums the word vectors of ``codes`` using two buffers that fit in the CPU cache.

    Also records each vector's squared distance from the previous one in ``steps``.
    """

    def __init__(self, codes: np.ndarray, vectors: np.ndarray):
        self._codes, self._vectors = codes, vectors
        self._rows, self._spare = np.zeros(
            (2, 2 * _VECTOR_BATCH_SIZE, DIMENSIONS), np.float32
        )
        self.steps = np.zeros(len(codes), np.float32)

    def sums(self, starts: np.ndarray, stop: int) -> np.ndarray:
        """Return a column of sums per text, for consecutive short texts or one of any length."""
        start = starts[0]
        if len(starts) == 1 and stop - start > _VECTOR_BATCH_SIZE:
            return (self._vectors[self._codes[start]] + self._halved(start + 1, stop))[
                :, None
            ]
        return np.add.reduceat(self._columns(start, stop), starts - start, axis=1)

    def _halved(self, start: int, stop: int) -> np.ndarray:
        if stop - start <= _VECTOR_BATCH_SIZE:
            return self._columns(start - 1, stop)[:, 1:].sum(axis=1)
        # Split at the same points as NumPy's pairwise summation, so rounding is unaffected.
        middle = start + (stop - start) // 16 * 8
        return self._halved(start, middle) + self._halved(middle, stop)

    def _columns(self, start: int, stop: int) -> np.ndarray:
        rows = self._rows[: stop - start]
        self._vectors.take(self._codes[start:stop], axis=0, out=rows, mode="clip")
        columns = _transpose_in_place(rows, self._spare)
        deltas = self._spare[: len(rows)].reshape(columns.shape)
        np.subtract(columns.ravel()[1:], columns.ravel()[:-1], out=deltas.ravel()[1:])
        deltas *= deltas
        self.steps[start + 1 : stop] = deltas.sum(axis=0)[1:]
        return columns


def _pool(
    words: TokenizedTexts, vectors: np.ndarray, squared_norms: np.ndarray
) -> np.ndarray:
    """Return each text's mean word vector, total variance, adjacent similarity and log length.

    Adjacent similarity is the mean RBF similarity of each vector to the previous one. Together
    with the variance it detects repetitive text, which the mean vector alone would miss.
    """
    has_words = words.lengths > 0
    starts = words.offsets[:-1][has_words]
    lengths = words.lengths[has_words]
    stops = starts + lengths

    sums = np.zeros((DIMENSIONS, len(starts)), np.float32)
    accumulator = _VectorAccumulator(words.codes, vectors)
    is_batch_start = (np.diff(starts // _VECTOR_BATCH_SIZE, prepend=-1) > 0) | (
        lengths > _VECTOR_BATCH_SIZE
    )
    for batch_start, batch_stop in pairwise(
        [*np.flatnonzero(is_batch_start), len(starts)]
    ):
        sums[:, batch_start:batch_stop] = accumulator.sums(
            starts[batch_start:batch_stop], stops[batch_stop - 1]
        )

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts) / lengths

    means = sums / lengths
    similarities = np.exp(-4 * accumulator.steps)
    similarities[starts] = 0
    variance = mean_per_text(squared_norms.take(words.codes)) - (means**2).sum(axis=0)

    pooled = np.zeros((len(words.lengths), DIMENSIONS + 3))
    pooled[has_words] = np.column_stack(
        [*means, variance, mean_per_text(similarities), np.log1p(lengths)]
    )
    return pooled


def _scale_features(
    pooled: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Standardize features, compress outliers, and weight the mean vector as a single feature."""
    features = np.arcsinh((pooled - mean) / scale)
    features[:, :DIMENSIONS] /= DIMENSIONS**0.5
    return features


def _forward(weights: Weights, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(features @ weights["hidden"] + weights["hidden_bias"], 0)
    return hidden, hidden @ weights["output"] + weights["output_bias"]


def _fit_network(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Weights:
    weights = {
        "hidden": rng.normal(0, 0.05, (features.shape[1], _HIDDEN_SIZE)),
        "hidden_bias": np.zeros(_HIDDEN_SIZE),
        "output": rng.normal(0, 0.05, _HIDDEN_SIZE),
        "output_bias": np.zeros(1),
    }
    optimizer = Adam(weights, rate=0.01, decay=0.1)
    for step in range(_TRAINING_STEPS):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        hidden, logits = _forward(weights, features[batch])
        d_logits = (sigmoid(logits) - labels[batch]) / _BATCH_SIZE
        d_hidden = np.outer(d_logits, weights["output"]) * (hidden > 0)
        gradients = {
            "hidden": features[batch].T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logits @ hidden,
            "output_bias": d_logits.sum(keepdims=True),
        }
        optimizer.step(gradients, 1 - step / _TRAINING_STEPS)
    return weights
