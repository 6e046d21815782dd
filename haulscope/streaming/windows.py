"""Waiting time per asset over tumbling, sliding and session windows.

All are standard watermarked aggregations. Partial aggregation runs before the shuffle, so a hot key
shuffles only one row per task and window, and Spark evicts a window's state when it closes.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    session_window,
    when,
    window,
)

from haulscope.functions.clock import MINUTE, seconds_between, add_seconds
from haulscope.functions.numbers import finite_or_null, safe_divide
from haulscope.functions.rules import MAX_GAP_SECONDS, is_delayed
from haulscope.operators.wait_windows import (
    WAIT_REPORT_SCHEMA,
    WINDOW_SECONDS,
    build_wait_reports,
    aggregate_wait_totals,
)
from haulscope.sources.batches import BatchTable
from haulscope.sources.topic import decode_messages
from haulscope.streaming.job import CATCH_UP_FEED, Feed, StreamJob

log = logging.getLogger(__name__)

# Maximum difference between a record's event time and arrival time, in either direction.
ALLOWED_SKEW_SECONDS = 10 * MINUTE

SLIDING_LENGTH = "15 minutes"
SLIDING_STEP = "5 minutes"

SLIDING_SCHEMA = (
    "asset_id string, window_end timestamp, n bigint, avg_wait double, max_wait double"
)
SESSION_SCHEMA = (
    "asset_id string, started_at timestamp, ended_at timestamp, records bigint, delays bigint, "
    "avg_wait double, went_silent boolean"
)


def with_arrival_watermark(records: DataFrame) -> DataFrame:
    """Add a zero-delay watermark on arrival time, since no record can be late by arrival time."""
    return records.withWatermark("arrived_at", "0 seconds")


def with_session_watermark(records: DataFrame) -> DataFrame:
    """Add a 1 ms arrival watermark, since a record exactly at the gap's end extends a session."""
    return records.withWatermark("arrived_at", "1 millisecond")


def timing_fault() -> Column:
    """Return why a record's event time is invalid: "untimed", "late" or "early"; null if valid."""
    delay = seconds_between("event_time", "arrived_at")
    return (
        when(delay.isNull(), "untimed")
        .when(delay > ALLOWED_SKEW_SECONDS, "late")
        .when(delay < -ALLOWED_SKEW_SECONDS, "early")
    )


def aggregate_waits_by_arrival_time(job: StreamJob) -> DataFrame:
    """Apply :func:`aggregate_wait_totals` to the stream using arrival-time windows."""
    return aggregate_wait_totals(
        with_arrival_watermark(job.records("waiting_time")), "arrived_at"
    )


def aggregate_waits_by_processing_time(
    job: StreamJob, window_seconds: int
) -> DataFrame:
    """Apply :func:`aggregate_wait_totals` to the stream using processing-time windows.

    A watermark only advances on input, so every micro-batch gets one empty heartbeat row whose
    timestamp closes windows even when no messages arrive.
    """
    records = job.records("waiting_time").select("asset_id", "waiting_time")
    heartbeats = job.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    watermarked_df = (
        records.unionByName(heartbeats.select(), allowMissingColumns=True)
        .withColumn("seen_at", current_timestamp())
        .withWatermark("seen_at", "0 seconds")
    )
    return aggregate_wait_totals(watermarked_df, "seen_at", window_seconds)


def start_wait_reports(
    job: StreamJob, totals: DataFrame, own_clock: bool = False
) -> BatchTable:
    """Publish a stream from :func:`aggregate_wait_totals` to the job's ``wait_windows`` table."""
    table = job.table("wait_windows", WAIT_REPORT_SCHEMA)

    def publish(windows: DataFrame, batch_id: int) -> None:
        table.write(build_wait_reports(windows), batch_id)

    job.publish_windows(totals, "wait_windows", publish, own_clock)
    return table


def start_processing_time_reports(job: StreamJob, window_seconds: int) -> BatchTable:
    """Publish average waiting times over processing-time windows."""
    return start_wait_reports(
        job, aggregate_waits_by_processing_time(job, window_seconds), own_clock=True
    )


def wait_windows_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Report each asset's average waiting time over five-minute arrival-time windows."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        reports = start_wait_reports(job, aggregate_waits_by_arrival_time(job))
    return reports.read()


def wait_windows_event_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Report five-minute average waits by event time, quarantining records with invalid timestamps.

    Each record is validated against its own arrival time, so one skewed clock cannot make other
    records late. Valid event times lag the maximum seen so far by at most twice the allowed skew.
    The watermark uses that delay, so it evicts state without ever dropping a record.
    """
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        decoded_df = decode_messages(job.messages(), "event_time", "waiting_time")
        flagged_df = decoded_df.filter("asset_id IS NOT NULL").withColumn(
            "reason", timing_fault()
        )
        valid_df = flagged_df.filter("reason IS NULL").withWatermark(
            "event_time", f"{2 * ALLOWED_SKEW_SECONDS} seconds"
        )
        reports = start_wait_reports(job, aggregate_wait_totals(valid_df, "event_time"))
        read_quarantined = job.append(
            flagged_df.filter("reason IS NOT NULL"), "set_aside"
        )
    counts = read_quarantined().groupBy("reason").count().collect()
    log.info("Records set aside so far: %s", dict(sorted(counts)))
    return reports.read()


def wait_windows_wall_clock(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Report five-minute average waiting times by processing time, even while the topic is idle."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        reports = start_processing_time_reports(job, window_seconds)
    return reports.read()


def sliding_wait_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Aggregate each asset's waiting time over 15-minute windows that slide every five minutes."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        reports = job.table("sliding_waits", SLIDING_SCHEMA)
        waiting_time = finite_or_null("waiting_time")
        totals = (
            with_arrival_watermark(job.records("waiting_time"))
            .groupBy("asset_id", window("arrived_at", SLIDING_LENGTH, SLIDING_STEP))
            .agg(
                count(waiting_time).alias("n"),
                F.sum(waiting_time).alias("total"),
                F.max(waiting_time).alias("max_wait"),
            )
        )

        def publish(windows: DataFrame, batch_id: int) -> None:
            columns = {
                "window_end": col("window.end"),
                "avg_wait": safe_divide("total", "n"),
            }
            reports.write(windows.filter("n > 0").withColumns(columns), batch_id)

        job.publish_windows(totals, "sliding_waits", publish)
    return reports.read()


def activity_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Sessionize each asset's live records and flag sessions closed by tracker inactivity."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        sessions = job.table("sessions", SESSION_SCHEMA)
        waiting_time = finite_or_null("waiting_time")
        totals = (
            with_session_watermark(job.records("waiting_time", "logistics_delay"))
            .groupBy(
                "asset_id", session_window("arrived_at", f"{MAX_GAP_SECONDS} seconds")
            )
            .agg(
                count("*").alias("records"),
                count_if(is_delayed()).alias("delays"),
                F.sum(waiting_time).alias("total_wait"),
                count(waiting_time).alias("waits"),
            )
        )

        def publish(windows: DataFrame, batch_id: int) -> None:
            columns = {
                "started_at": col("session_window.start"),
                "ended_at": add_seconds("session_window.end", -MAX_GAP_SECONDS),
                "avg_wait": safe_divide("total_wait", "waits"),
                "went_silent": col("closed"),
            }
            sessions.write(windows.withColumns(columns), batch_id)

        job.publish_windows(totals, "sessions", publish)
    return sessions.read()
