"""Common loaders and filters for the telemetry history."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from haulscope.functions.clock import DAY, day_number
from haulscope.functions.geo import is_fix
from haulscope.operators.gazetteer import Gazetteer
from haulscope.sources.tables import load


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings from the telemetry history."""
    return load(spark, data_dir, "telemetry")


def load_gazetteer(spark: SparkSession, data_dir: str) -> Gazetteer:
    """Build a gazetteer from the places table in ``data_dir``."""
    return Gazetteer(load(spark, data_dir, "places"))


def filter_with_asset_and_time(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null asset and event time, as required to order them per asset."""
    return readings.dropna(subset=["asset_id", "event_time"])


def filter_valid_fixes(readings: DataFrame) -> DataFrame:
    """Keep readings that have an asset, an event time and a valid GPS fix."""
    return filter_with_asset_and_time(readings).filter(is_fix())


def filter_by_days(readings: DataFrame, days: Iterable[date]) -> DataFrame:
    """Keep readings that fall on the given UTC days."""
    return filter_by_time_ranges(
        readings, ((n * DAY, (n + 1) * DAY) for n in map(day_number, days))
    )


def filter_by_time_ranges(
    readings: DataFrame, ranges: Iterable[tuple[int, int]]
) -> DataFrame:
    """Keep readings in any of the half-open ``[start, end)`` ranges, given in epoch seconds.

    Overlapping and adjacent ranges are merged, and each merged range is pushed down separately,
    so an outlier timestamp does not force a scan of everything in between.
    """
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return readings.filter(_in_any_time_range(merged) if merged else lit(False))


def _in_any_time_range(ranges: list[tuple[int, int]]) -> Column:
    """Combine the range predicates in a balanced OR tree to keep the expression shallow."""
    if len(ranges) > 1:
        return _in_any_time_range(ranges[: len(ranges) // 2]) | _in_any_time_range(
            ranges[len(ranges) // 2 :]
        )
    start, end = (timestamp_seconds(lit(epoch_seconds)) for epoch_seconds in ranges[0])
    return (col("event_time") >= start) & (col("event_time") < end)
