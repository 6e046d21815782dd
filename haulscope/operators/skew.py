"""Hot key detection and skew-resistant joins."""

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from haulscope.session import (
    MAX_BROADCAST_BYTES,
    ROWS_PER_SLICE,
    materialize_with_metric,
    get_setting,
    get_shuffle_partitions,
)

# Slices are hash-partitioned, and this many per partition is enough to balance the load.
_SAMPLES_PER_PARTITION = 16
MAX_SKEW_SAMPLES = 2**18 - 1

_MAX_LONG = 2**63 - 1

# Per-value overhead in a broadcast hash table, excluding variable-width data.
_BYTES_PER_VALUE = 24
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)


def get_skew_sample_limit(spark: SparkSession) -> int:
    """Return the maximum skew sample size for this session's shuffle partition count."""
    return min(
        get_shuffle_partitions(spark) * _SAMPLES_PER_PARTITION - 1, MAX_SKEW_SAMPLES
    )


def sample_for_skew(
    df: DataFrame, identity: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Sample ``columns`` from about one row in ``rowsPerSlice``.

    Keys are sampled in proportion to their row counts, which shows where work must be split. The
    sample affects only partitioning, never results. Rows are selected by a hash of the ``identity``
    columns, so a retried task samples the same rows. An aggregation keeps one row per hash bucket,
    capping the sample at :func:`get_skew_sample_limit` rows without collecting it in a single task.
    """
    spark = df.sparkSession
    return (
        df.withColumn("_draw", shiftrightunsigned(xxhash64(*identity), 1))
        .filter(col("_draw") <= _MAX_LONG // get_setting(spark, ROWS_PER_SLICE))
        .groupBy(col("_draw") % get_skew_sample_limit(spark))
        .agg(F.min(struct("_draw", *(columns or identity))).alias("seated"))
        .select("seated.*")
        .drop("_draw")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Run ``df.join(lookup, on, how)``, salting the hot keys in ``df``.

    Supports inner, left, semi and anti joins. A hot key gets one salt per sampled row, and only
    hot keys are replicated in ``lookup``. ``identity`` lists the columns that identify a row and
    defaults to all columns.

    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    identity = identity or df.columns
    on = list(on)
    sampled_keys = sample_for_skew(df, identity, on)
    hot_keys = broadcast(sampled_keys.groupBy(on).agg(count("*").alias("_salts")))
    num_salts = coalesce("_salts", lit(1))
    row_hash = xxhash64(*identity)
    # Null join keys never match, so those rows can go to any partition.
    has_null_key = reduce(or_, (col(column).isNull() for column in on))

    salted_df = df.join(hot_keys, on, "left").select(
        *df.columns,
        when(has_null_key, row_hash).otherwise(pmod(row_hash, num_salts)).alias("_salt")
    )
    replicated_lookup = lookup.join(hot_keys, on, "left").select(
        *lookup.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def fits_broadcast(spark: SparkSession, num_values: int, text_bytes: int = 0) -> bool:
    """Return whether a table with this value count and text size fits ``maxBroadcastBytes``."""
    return num_values * _BYTES_PER_VALUE + text_bytes <= get_setting(
        spark, MAX_BROADCAST_BYTES
    )


class Lookup:
    """A lookup table with few rows per key, materialized and sized once before any join.

    Uses a broadcast join if it fits ``maxBroadcastBytes``, and a salted join otherwise.
    """

    def __init__(self, entries: DataFrame, on: Sequence[str]):
        self._entries, num_broadcasts = materialize_and_estimate_size(entries)
        self._fits = num_broadcasts == 1
        self._on = list(on)

    def attach(
        self, df: DataFrame, how: str = "left", identity: Sequence[str] | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table. See :func:`salted_join` for ``identity``."""
        if self._fits:
            return df.join(broadcast(self._entries), self._on, how)
        return salted_join(df, self._entries, self._on, how, identity)


def materialize_and_estimate_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Return ``df`` materialized and its estimated size in units of ``maxBroadcastBytes``.

    The size is rounded up and is at least 1.
    """
    string_cols = [
        df[field.name].cast("string")
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    row_bytes = (
        octet_length(concat_ws("", *string_cols)) + len(df.columns) * _BYTES_PER_VALUE
    )
    materialized, total_bytes = materialize_with_metric(
        df, zeroifnull(F.sum(row_bytes))
    )
    return materialized, max(
        1, ceil(total_bytes / max(1, get_setting(df.sparkSession, MAX_BROADCAST_BYTES)))
    )
