"""Streams derived from live traffic alerts: escalations, delay reports and fleet-wide counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_dt_interval,
    sequence,
    when,
    zeroifnull,
)

from haulscope.functions.clock import MINUTE, floor_time, seconds_between, add_seconds
from haulscope.functions.rules import STATUS_COLUMNS, is_delayed
from haulscope.operators.follow_up import MAX_OFFSET, aggregate_over_spans
from haulscope.operators.wait_windows import WINDOW_SECONDS
from haulscope.session import cached, run_concurrently
from haulscope.streaming.alerts import track_state_changes
from haulscope.streaming.job import CATCH_UP_FEED, Feed, StreamJob
from haulscope.streaming.settling import FinalizingTable, latest_arrival_time

ESCALATE_AFTER_SECONDS = 15 * MINUTE
FOLLOW_UP_SECONDS = 30 * MINUTE

_RAISED_ALERT_SCHEMA = "msg_offset bigint, asset_id string, raised_at timestamp"
_DELAY_REPORTS_SCHEMA = "delay_reports bigint, first_delay_offset bigint, first_reason string, lead_seconds double"
_STUCK_ASSETS_SCHEMA = (
    "window_end timestamp, raised bigint, cleared bigint, critical_assets bigint"
)


def track_uncleared_alerts(
    pending: DataFrame, records: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return pending and new alerts not cleared by their deadline, with critical record counts."""
    alerts = pending.unionByName(
        _select_raised_alerts(changes).withColumn("critical_records", lit(1))
    )
    record_counts = aggregate_over_spans(
        alerts,
        records,
        after=(col("raised_at"), col("msg_offset")),
        until=_escalation_deadline(),
        counts={"confirming": col("critical"), "clearing": ~col("critical")},
    )
    return (
        alerts.join(record_counts.filter("clearing = 0"), "msg_offset")
        .withColumn("critical_records", col("critical_records") + col("confirming"))
        .select(pending.columns)
    )


def match_delay_reports(
    pending: DataFrame, records: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return pending and new alerts with a running summary of their subsequent delay reports."""
    alerts = pending.unionByName(
        _select_raised_alerts(changes), allowMissingColumns=True
    )
    delay_stats = aggregate_over_spans(
        alerts,
        records.filter(is_delayed()),
        after=(col("raised_at"), lit(MAX_OFFSET)),
        until=add_seconds("raised_at", FOLLOW_UP_SECONDS),
        counts={"new_reports": lit(True)},
        first=["msg_offset", "arrived_at", "logistics_delay_reason"],
    )

    def keep_first_value(name: str, new_value: Column) -> Column:
        return (
            when(col("delay_reports") > 0, col(name)).otherwise(new_value).alias(name)
        )

    return alerts.join(delay_stats, "msg_offset").select(
        "msg_offset",
        "asset_id",
        "raised_at",
        (zeroifnull("delay_reports") + col("new_reports")).alias("delay_reports"),
        keep_first_value("first_delay_offset", col("first_msg_offset")),
        keep_first_value("first_reason", col("first_logistics_delay_reason")),
        keep_first_value(
            "lead_seconds", seconds_between("raised_at", "first_arrived_at")
        ),
    )


def extend_stuck_assets_series(
    last_window: DataFrame, records: DataFrame, changes: DataFrame
) -> DataFrame:
    """Extend the stuck-asset time series from its last stored window to the batch's latest record."""
    window_start = floor_time("arrived_at", WINDOW_SECONDS)
    window_end = add_seconds(window_start, WINDOW_SECONDS).alias("window_end")
    step = make_dt_interval(secs=lit(WINDOW_SECONDS))
    all_windows = (
        records.select(window_end)
        .union(last_window.select("window_end"))
        .agg(sequence(F.min("window_end"), F.max("window_end"), step).alias("ends"))
        .select(explode("ends").alias("window_end"))
    )
    critical = col("critical")
    deltas = changes.select(
        window_end,
        critical.cast("bigint").alias("raised"),
        (~critical).cast("bigint").alias("cleared"),
        when(critical, 1).otherwise(-1).alias("critical_assets"),
    )
    window_totals = (
        deltas.unionByName(last_window)
        .unionByName(all_windows, allowMissingColumns=True)
        .groupBy("window_end")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in deltas.columns[1:]))
    )
    # An unpartitioned window is safe: one row per five minutes of the batch, for any fleet size.
    running_total = F.sum("critical_assets").over(Window.orderBy("window_end"))
    return window_totals.withColumn("critical_assets", running_total)


def stuck_escalation_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Escalate alerts not cleared within 15 minutes, even if the asset has stopped reporting."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        pending = job.snapshot(
            "state/deadlines", f"{_RAISED_ALERT_SCHEMA}, critical_records bigint"
        )
        escalations = job.table(
            "escalations",
            f"{_RAISED_ALERT_SCHEMA}, escalated_at timestamp, critical_records bigint",
        )

        def process_batch(
            records: DataFrame, changes: DataFrame, batch_id: int
        ) -> None:
            alerts = track_uncleared_alerts(
                pending.read(before=batch_id), records, changes
            ).withColumns(
                {
                    "escalated_at": _escalation_deadline(),
                    "overdue": (
                        latest_arrival_time(records) > _escalation_deadline()
                    ).eqNullSafe(True),
                }
            )
            with cached(alerts):
                run_concurrently(
                    spark,
                    lambda: escalations.write(alerts.filter("overdue"), batch_id),
                    lambda: pending.write(alerts.filter("NOT overdue"), batch_id),
                )

        track_state_changes(job, job.records(*STATUS_COLUMNS), process_batch)
    return escalations.read()


def alert_delay_join_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Join each traffic alert to the delay reports that arrive within the next 30 minutes."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        outcomes = FinalizingTable(
            job,
            "alert_outcomes",
            schema=f"msg_offset bigint, asset_id string, {_DELAY_REPORTS_SCHEMA}",
            open_schema=f"{_RAISED_ALERT_SCHEMA}, {_DELAY_REPORTS_SCHEMA}",
        )

        def process_batch(
            records: DataFrame, changes: DataFrame, batch_id: int
        ) -> None:
            alerts = match_delay_reports(outcomes.left_open(batch_id), records, changes)
            is_expired = latest_arrival_time(records) > add_seconds(
                "raised_at", FOLLOW_UP_SECONDS
            )
            outcomes.write(alerts, is_expired, batch_id)

        columns = (*STATUS_COLUMNS, "logistics_delay", "logistics_delay_reason")
        track_state_changes(job, job.records(*columns), process_batch)
    return outcomes.read()


def critical_assets_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Count the assets stuck in traffic across the fleet at five-minute intervals."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        series = FinalizingTable(job, "critical_assets", _STUCK_ASSETS_SCHEMA)

        def process_batch(
            records: DataFrame, changes: DataFrame, batch_id: int
        ) -> None:
            windows = extend_stuck_assets_series(
                series.left_open(batch_id), records, changes
            )
            series.write(
                windows, col("window_end") <= latest_arrival_time(records), batch_id
            )

        track_state_changes(job, job.records(*STATUS_COLUMNS), process_batch)
    return series.read()


def _select_raised_alerts(changes: DataFrame) -> DataFrame:
    return changes.filter("critical").selectExpr(
        "msg_offset", "asset_id", "arrived_at AS raised_at"
    )


def _escalation_deadline() -> Column:
    return add_seconds("raised_at", ESCALATE_AFTER_SECONDS)
