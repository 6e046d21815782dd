"""Asset activity over time: time per status, hourly snapshots, and tracker outages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, struct, when

from haulscope.functions.clock import HOUR, ceil_time, seconds_between, add_seconds
from haulscope.functions.numbers import finite_or_null, safe_divide
from haulscope.functions.rules import MAX_GAP_SECONDS, is_in_transit
from haulscope.operators.timeline import ASSET_HISTORY
from haulscope.plans.readings import load_history, filter_with_asset_and_time

# Number of hourly snapshots that each reading contributes to.
SNAPSHOT_LOOKBACK_HOURS = 2

_FORWARD_FILL_COLUMNS = ("shipment_status", "traffic_status", "asset_utilization")


def time_per_status(readings: DataFrame) -> DataFrame:
    """Compute duration, share of time and time-weighted utilization per asset and shipment status.

    A reading's duration is the gap to the asset's next one, or zero if that exceeds ``MAX_GAP_SECONDS``.
    """
    gap = seconds_between("event_time", "next_event_time")
    duration = when(gap <= MAX_GAP_SECONDS, gap).otherwise(0.0)
    utilization = finite_or_null("asset_utilization")
    weighted_avg = safe_divide(
        F.sum(utilization * duration), F.sum(when(utilization.isNotNull(), duration))
    )
    per_status = (
        ASSET_HISTORY.with_next(filter_with_asset_and_time(readings), "event_time")
        .groupBy("asset_id", "shipment_status")
        .agg(
            F.sum(duration).alias("seconds"), weighted_avg.alias("weighted_utilization")
        )
    )
    share = safe_divide(
        "seconds", F.sum("seconds").over(Window.partitionBy("asset_id"))
    )
    return per_status.select(
        "asset_id",
        "shipment_status",
        "seconds",
        share.alias("share"),
        "weighted_utilization",
    )


def hourly_snapshots(readings: DataFrame) -> DataFrame:
    """Return each asset's last known values at every hour boundary within two hours after a reading.

    Readings are pre-aggregated to the latest values per asset and hour; only those rows are
    replicated into the following hour.
    """

    def with_sort_key(name: str) -> Column:
        value = col(name)
        return when(
            value.isNotNull(), struct("event_time", "reading_id", value.alias("value"))
        )

    snapshot_cols = ("reading_id", *_FORWARD_FILL_COLUMNS)
    per_hour = (
        filter_with_asset_and_time(readings)
        .groupBy("asset_id", ceil_time("event_time", HOUR).alias("hour"))
        .agg(
            *(
                F.max(with_sort_key(name)).alias(f"last_{name}")
                for name in snapshot_cols
            )
        )
    )
    snapshot_times = array(
        *(
            add_seconds("hour", offset * HOUR)
            for offset in range(SNAPSHOT_LOOKBACK_HOURS)
        )
    )
    return (
        per_hour.withColumn("snapshot_at", explode(snapshot_times))
        .groupBy("asset_id", "snapshot_at")
        .agg(*(F.max(f"last_{name}").alias(f"last_{name}") for name in snapshot_cols))
        .select(
            "asset_id",
            "snapshot_at",
            "last_reading_id.reading_id",
            seconds_between("last_reading_id.event_time", "snapshot_at").alias(
                "age_seconds"
            ),
            *(col(f"last_{name}.value").alias(name) for name in _FORWARD_FILL_COLUMNS),
        )
    )


def find_outages(readings: DataFrame) -> DataFrame:
    """Return in-transit readings after which the asset sent no data for over 30 minutes.

    Trackers are idle between jobs, so only gaps in transit count as outages. If the asset has no
    later reading, ``heard_again_at`` is null and ``silent_seconds`` runs to the end of the history.
    """
    valid_df = filter_with_asset_and_time(readings)
    gap_end = coalesce("next_event_time", valid_df.agg(F.max("event_time")).scalar())
    return (
        ASSET_HISTORY.with_next(valid_df, "event_time")
        .withColumn("silent_seconds", seconds_between("event_time", gap_end))
        .filter(is_in_transit() & (col("silent_seconds") > MAX_GAP_SECONDS))
        .select(
            "reading_id",
            "asset_id",
            "latitude",
            "longitude",
            col("event_time").alias("silent_since"),
            col("next_event_time").alias("heard_again_at"),
            "silent_seconds",
        )
    )


def status_time_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each asset spends in each shipment status."""
    return time_per_status(load_history(spark, data_dir))


def fleet_hourly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known state of every active asset at each hour boundary."""
    return hourly_snapshots(load_history(spark, data_dir))


def tracker_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the location and duration of tracker outages for shipments in transit."""
    return find_outages(load_history(spark, data_dir))
