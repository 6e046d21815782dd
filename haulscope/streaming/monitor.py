"""The stream layer as a whole: the live monitor, and its rehearsal on a replayed CSV export."""

import logging
from collections.abc import Callable
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from haulscope.functions.rules import CLEARED, RAISED
from haulscope.operators.wait_windows import (
    WAIT_REPORT_SCHEMA,
    WINDOW_SECONDS,
    report_line,
    build_wait_reports,
)
from haulscope.plans.replay import is_replayed, run_replay, topic_folder
from haulscope.schemas import MESSAGE_SCHEMA
from haulscope.session import cached, resolve_job_dir, run_concurrently
from haulscope.sources.batches import BatchTable, batch_path
from haulscope.sources.tables import load
from haulscope.sources.topic import FolderTopic, dead_letters, decode_messages
from haulscope.streaming.alerts import (
    ALERT_INPUT_COLUMNS,
    ALERT_SCHEMA,
    changes_to_alerts,
    track_state_changes,
)
from haulscope.streaming.job import CATCH_UP_FEED, Feed, StreamJob
from haulscope.streaming.windows import (
    aggregate_waits_by_arrival_time,
    aggregate_waits_by_processing_time,
)

log = logging.getLogger(__name__)


class MonitorTables(NamedTuple):
    """What the monitor appends to."""

    alerts: BatchTable
    windows: BatchTable
    rejected: BatchTable

    @classmethod
    def made_by(cls, table: Callable[[str, str], BatchTable]) -> Self:
        """Open each of them with ``table(name, schema)``."""
        return cls(
            table("alerts", ALERT_SCHEMA),
            table("wait_windows", WAIT_REPORT_SCHEMA),
            table("dead_letters", f"{MESSAGE_SCHEMA}, reason string"),
        )


def start_monitor(
    job: StreamJob,
    tables: MonitorTables | None = None,
    echo: int = 0,
    clock_seconds: int | None = None,
) -> tuple[BatchTable, BatchTable]:
    """Start the alert branch and the window branch, and return the table of each.

    Each alert and window is also written as a line of text under ``report_lines``. The alert branch
    sets unusable messages aside in ``dead_letters``, which saves a third pass over the topic.
    Up to ``echo`` lines of each batch are logged too. Windows go by arrival time, unless
    ``clock_seconds`` gives their length on the job's own clock. ``tables`` default to the job's.
    """
    tables = tables or MonitorTables.made_by(job.table)
    alerts, windows, rejected = tables

    def publish(
        rows: DataFrame, table: BatchTable, kind: str, line: Column, batch_id: int
    ) -> None:
        lines = batch_path(job.path(f"report_lines/kind={kind}"), batch_id)
        run_concurrently(
            job.spark,
            lambda: table.write(rows, batch_id),
            lambda: rows.select(line).write.mode("overwrite").text(lines),
        )
        if echo:
            for (text,) in rows.select(line).take(echo):
                log.info("%s", text)

    def publish_alerts(batch: DataFrame, changes: DataFrame, batch_id: int) -> None:
        run_concurrently(
            job.spark,
            lambda: publish(
                changes_to_alerts(changes), alerts, "alert", col("message"), batch_id
            ),
            lambda: rejected.write(
                dead_letters(batch.filter("asset_id IS NULL")), batch_id
            ),
        )

    def publish_windows(totals: DataFrame, batch_id: int) -> None:
        with cached(build_wait_reports(totals)) as reports:
            publish(reports, windows, "window", report_line(), batch_id)

    messages = decode_messages(job.messages(), *ALERT_INPUT_COLUMNS)
    rejected_payload = when(col("asset_id").isNull(), col("payload"))
    track_state_changes(
        job, messages.withColumn("payload", rejected_payload), publish_alerts
    )
    totals = (
        aggregate_waits_by_processing_time(job, clock_seconds)
        if clock_seconds
        else aggregate_waits_by_arrival_time(job)
    )
    job.publish_windows(
        totals, "wait_windows", publish_windows, own_clock=bool(clock_seconds)
    )
    return alerts, windows


def stream_monitor_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
    echo: int = 0,
) -> DataFrame:
    """Monitor the topic: traffic alerts, five-minute waiting averages, and their report lines."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        tables = MonitorTables.made_by(job.table)
        start_monitor(job, tables, echo)
    return _build_report_rows(tables.alerts, tables.windows)


def stream_monitor_live_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
    echo: int = 0,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Monitor a live topic, reporting each window when the clock passes its end, even if idle."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        tables = MonitorTables.made_by(job.table)
        start_monitor(job, tables, echo, window_seconds)
    return _build_report_rows(tables.alerts, tables.windows)


def replay_to_alerts_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Replay the CSV export as messages, raise alerts from them, and sum these up per asset.

    A job that is resumed finds its finished replay and only goes on consuming it.
    """
    folder = resolve_job_dir(spark, out_dir)
    topic = FolderTopic(topic_folder(folder), max_files_per_batch, is_sorted=True)
    if not is_replayed(spark, folder):
        run_replay(load(spark, data_dir, "telemetry_csv"), folder)

    with StreamJob(spark, data_dir, folder, Feed(topic)) as job:
        alerts = job.table("alerts", ALERT_SCHEMA)
        consumed = job.table("consumed", "asset_id string, count bigint")

        def publish(records: DataFrame, changes: DataFrame, batch_id: int) -> None:
            run_concurrently(
                spark,
                lambda: consumed.write(records.groupBy("asset_id").count(), batch_id),
                lambda: alerts.write(changes_to_alerts(changes), batch_id),
            )

        track_state_changes(job, job.records(*ALERT_INPUT_COLUMNS), publish)

    return (
        alerts.read()
        .unionByName(consumed.read(), allowMissingColumns=True)
        .groupBy("asset_id")
        .agg(
            F.sum("count").alias("records"),
            count_if(col("alert_type") == RAISED).alias("raised"),
            count_if(col("alert_type") == CLEARED).alias("cleared"),
            F.max("msg_offset").alias("last_alert_line_id"),
        )
    )


def _build_report_rows(alerts: BatchTable, windows: BatchTable) -> DataFrame:
    alert_rows = alerts.read().withColumnsRenamed(
        {"alert_type": "kind", "message": "report_line"}
    )
    window_rows = windows.read().withColumns(
        {"kind": lit("WINDOW"), "report_line": report_line()}
    )
    return alert_rows.unionByName(window_rows, allowMissingColumns=True).select(
        "kind", "asset_id", "msg_offset", "window_end_ms", "avg_wait", "report_line"
    )
