"""Aggregate an asset's records over time spans without an interval join.

An interval join would pair every alert of a high-volume asset with every nearby record. Instead,
both boundaries of each span are inserted as marker rows into the asset's timeline, which is scanned
from newest to oldest. A span's counts are the difference between the running counts at its markers.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from haulscope.operators.timeline import Timeline

# Use as a span's start offset to exclude every record at the start timestamp.
MAX_OFFSET = 2**63 - 1

_NEWEST_FIRST = Timeline(key=("asset_id",), order=("_age", "_depth", "_sign", "_span"))


def aggregate_over_spans(
    spans: DataFrame,
    records: DataFrame,
    *,
    after: tuple[Column, Column],
    until: Column,
    counts: Mapping[str, Column],
    first: Sequence[str] = (),
) -> DataFrame:
    """For each span, aggregate its asset's records between ``after`` and ``until``.

    Both inputs have ``asset_id`` and a unique ``msg_offset``; records also have ``arrived_at``.
    ``after`` is an exclusive (arrival time, offset) bound. ``until`` is an inclusive time bound.

    Returns each span's ``msg_offset``, the number of records that match each of the named
    conditions in ``counts``, and ``first_<column>`` from the earliest record in the span.
    """

    def build_sort_key(timestamp: Column, offset: Column, sign: int) -> list[Column]:
        return [
            (-unix_micros(timestamp)).alias("_age"),
            bitwise_not(offset).alias("_depth"),
            lit(sign).alias("_sign"),
        ]

    # These signs sort a marker before a record with the same timestamp and offset.
    start_sign, end_sign, record_sign = 1, -1, 2
    boundaries = array(
        struct(*build_sort_key(*after, start_sign)),
        struct(*build_sort_key(until, lit(MAX_OFFSET), end_sign)),
    )
    markers = spans.select(
        "asset_id", col("msg_offset").alias("_span"), inline(boundaries)
    )
    events = records.select(
        "asset_id",
        lit(0).cast("bigint").alias("_span"),
        *build_sort_key(col("arrived_at"), col("msg_offset"), record_sign),
        lit(1).alias("_records"),
        *(
            condition.cast("int").alias(f"_is_{name}")
            for name, condition in counts.items()
        ),
        *first,
    )

    is_record = col("_sign") == record_sign
    running_totals = _NEWEST_FIRST.with_running(
        events.unionByName(markers, allowMissingColumns=True),
        sums={
            "_inside": col("_records"),
            **{name: col(f"_is_{name}") for name in counts},
        },
        maxima=(
            {"_next": when(is_record, struct("_age", "_depth", *first))}
            if first
            else None
        ),
    )
    span_counts = {
        name: F.sum(col(name) * col("_sign")) for name in ("_inside", *counts)
    }

    def get_first_value(name: str) -> Column:
        next_value = F.max(when(col("_sign") == start_sign, col("_next")[name]))
        return when(span_counts["_inside"] > 0, next_value)

    return (
        running_totals.filter(~is_record)
        .groupBy(col("_span").alias("msg_offset"))
        .agg(
            *(span_counts[name].alias(name) for name in counts),
            *(get_first_value(name).alias(f"first_{name}") for name in first),
        )
    )
