"""Data quality checks: field profiling and detection of lost and late messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    equal_null,
    inline,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

from haulscope.functions.clock import MINUTE, floor_time, seconds_between, utc_day
from haulscope.functions.numbers import finite_or_null
from haulscope.functions.rules import STATUS_COLUMNS, is_critical
from haulscope.operators.alerts import detect_state_changes
from haulscope.operators.timeline import ASSET_ARRIVALS, Timeline
from haulscope.operators.wait_windows import WINDOW_SECONDS
from haulscope.plans.history import DEDUP_KEY
from haulscope.plans.readings import (
    load_history,
    filter_by_days,
    filter_with_asset_and_time,
)
from haulscope.session import materialize
from haulscope.sources.tables import collect_distinct_days, load
from haulscope.sources.topic import decode_records

ALLOWED_LATENESS_MINUTES = (0, 1, 5, 10, 30, 60, 360)

# Inclusive (min, max) range of plausible values for each numeric field.
PLAUSIBLE_RANGES = {
    "latitude": (-90.0, 90.0),
    "longitude": (-180.0, 180.0),
    "waiting_time": (0.0, float("inf")),
    "asset_utilization": (0.0, 100.0),
    "logistics_delay": (0.0, 1.0),
}
TEXT_FIELDS = (
    "asset_id",
    "shipment_status",
    "traffic_status",
    "logistics_delay_reason",
)

_TOPIC_ORDER = Timeline(key=(), order=("arrived_at", "msg_offset"))
_TRACKER_ORDER = Timeline(key=("asset_id",), order=("event_time", "msg_offset"))


def profile_fields(readings: DataFrame) -> DataFrame:
    """Count missing, implausible and distinct values per UTC day and field."""

    def build_entry(
        field: str, number: Column, text: Column, is_implausible: Column
    ) -> Column:
        return struct(
            lit(field).alias("field"),
            number.cast("double").alias("number"),
            text.cast("string").alias("text"),
            is_implausible.alias("implausible"),
        )

    def is_empty_or_untrimmed(text: Column) -> Column:
        return (text == "") | (trim(text) != text)

    # NaN sorts above infinity, so it lies outside every range.
    entries = [
        build_entry(field, col(field), lit(None), ~col(field).between(low, high))
        for field, (low, high) in PLAUSIBLE_RANGES.items()
    ] + [
        build_entry(field, lit(None), col(field), is_empty_or_untrimmed(col(field)))
        for field in TEXT_FIELDS
    ]
    per_value = (
        readings.select(utc_day("event_time").alias("day"), inline(array(*entries)))
        .groupBy("day", "field", "number", "text")
        .agg(count("*").alias("rows"), count_if("implausible").alias("implausible"))
    )
    is_missing = col("number").isNull() & col("text").isNull()
    return per_value.groupBy("day", "field").agg(
        F.sum("rows").alias("readings"),
        F.sum(when(is_missing, col("rows")).otherwise(0)).alias("missing"),
        F.sum("implausible").alias("implausible"),
        count_if(~is_missing).alias("distinct_values"),
    )


def reconcile_layers(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Count matched, missing and differing readings per asset for each day both layers cover."""

    def normalize_layer(df: DataFrame, is_live: bool) -> DataFrame:
        return filter_with_asset_and_time(df).select(
            utc_day("event_time").alias("day"),
            *DEDUP_KEY,
            finite_or_null(col("waiting_time").cast("double")).alias("wait"),
            lit(is_live).alias("live"),
        )

    # Push the topic's days down to the history scan so that only overlapping days are shuffled.
    live = materialize(normalize_layer(records, is_live=True))
    history = normalize_layer(
        filter_by_days(readings, collect_distinct_days(live)), is_live=False
    )
    is_live = col("live")
    per_reading = (
        history.union(filter_by_days(live, collect_distinct_days(history)))
        .groupBy("day", *DEDUP_KEY)
        .agg(
            bool_or(~is_live).alias("in_history"),
            bool_or(is_live).alias("in_topic"),
            F.max(when(~is_live, col("wait"))).alias("history_wait"),
            F.max(when(is_live, col("wait"))).alias("topic_wait"),
        )
    )
    in_both = col("in_history") & col("in_topic")
    return per_reading.groupBy("day", "asset_id").agg(
        count_if(in_both).alias("in_both"),
        count_if(~col("in_topic")).alias("only_history"),
        count_if(~col("in_history")).alias("only_topic"),
        count_if(in_both & ~equal_null("history_wait", "topic_wait")).alias(
            "wait_differs"
        ),
    )


def measure_watermark_losses(
    records: DataFrame,
    allowed_lateness_minutes: tuple[int, ...] = ALLOWED_LATENESS_MINUTES,
) -> DataFrame:
    """Count dropped records and affected assets and windows for each candidate watermark delay.

    A record is late if it trails the maximum event time seen so far by more than the allowed
    lateness. Records timestamped after their own arrival do not advance that high-water mark.
    """
    events = materialize(
        filter_with_asset_and_time(records).select(
            "msg_offset", "arrived_at", *DEDUP_KEY
        )
    )
    valid_event_time = when(col("event_time") <= col("arrived_at"), col("event_time"))
    # The running maximum can include the current row, since a record is never late against itself.
    with_lateness = _TOPIC_ORDER.with_running(
        events, maxima={"high_mark": valid_event_time}
    ).withColumn("behind", seconds_between("event_time", "high_mark"))

    # On-time records all share one group, which partial aggregation reduces within each task.
    is_late = col("behind") > 0
    thresholds = {f"late_{minutes}": minutes for minutes in allowed_lateness_minutes}
    per_window = with_lateness.groupBy(
        when(is_late, col("asset_id")).alias("late_asset"),
        when(is_late, floor_time("event_time", WINDOW_SECONDS)),
    ).agg(
        count("*").alias("records"),
        *(
            count_if(col("behind") > minutes * MINUTE).alias(name)
            for name, minutes in thresholds.items()
        ),
    )
    per_asset = per_window.groupBy("late_asset").agg(
        F.sum("records").alias("records"),
        *(F.sum(name).alias(name) for name in thresholds),
        *(count_if(col(name) > 0).alias(f"{name}_windows") for name in thresholds),
    )
    loss_metrics = (
        struct(
            lit(minutes).alias("allowance_minutes"),
            zeroifnull(F.sum("records")).alias("records"),
            zeroifnull(F.sum(name)).alias("late_records"),
            count_if(col(name) > 0).alias("late_assets"),
            zeroifnull(F.sum(f"{name}_windows")).alias("late_windows"),
        )
        for name, minutes in thresholds.items()
    )
    return per_asset.agg(array(*loss_metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def compare_alert_orders(records: DataFrame) -> DataFrame:
    """Compare the alerts raised in arrival order with those raised in event-time order, per asset.

    A late message can trigger a false alert (``spurious``) or suppress a real one (``missed``).
    """
    states = materialize(
        filter_with_asset_and_time(records)
        .withColumn("critical", is_critical())
        .drop(*STATUS_COLUMNS)
    )

    def detect_alerts(timeline: Timeline, sign: int) -> DataFrame:
        alerts = detect_state_changes(states, timeline).filter("critical")
        return alerts.select("asset_id", "msg_offset", lit(sign).alias("vote"))

    alert_diff = col("vote")
    return (
        detect_alerts(ASSET_ARRIVALS, 1)
        .union(detect_alerts(_TRACKER_ORDER, -1))
        .groupBy("msg_offset", "asset_id")
        .agg(F.sum(alert_diff).alias("vote"))
        .groupBy("asset_id")
        .agg(
            count_if(alert_diff == 0).alias("confirmed"),
            count_if(alert_diff > 0).alias("spurious"),
            count_if(alert_diff < 0).alias("missed"),
        )
    )


def history_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track missing, implausible and distinct values by day, to spot failing trackers and feeds."""
    return profile_fields(load_history(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the history with the topic where they overlap, to find lost or changed readings."""
    records = decode_records(
        load(spark, data_dir, "telemetry_topic"), "event_time", "waiting_time"
    )
    return reconcile_layers(load_history(spark, data_dir), records)


def watermark_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records each allowed lateness setting would drop."""
    records = decode_records(load(spark, data_dir, "telemetry_topic"), "event_time")
    return measure_watermark_losses(records)


def alert_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live traffic alerts triggered or suppressed by late messages, per asset."""
    messages = load(spark, data_dir, "telemetry_topic")
    return compare_alert_orders(decode_records(messages, "event_time", *STATUS_COLUMNS))
