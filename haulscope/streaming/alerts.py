"""Live traffic alerts: one when an asset in transit gets stuck, and one when that clears.

The keyed state (whether each asset is stuck) is stored in a small table between micro-batches.
A grouped state function would process all of an asset's records in one task, which a hot key or a
long backlog can make arbitrarily large. Using a table lets the same operator as the backfill
distribute each micro-batch across the cluster, and keeps the data in the JVM.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from haulscope.functions.rules import STATUS_COLUMNS, alert_columns, is_critical
from haulscope.operators.alerts import detect_state_changes, update_critical_assets
from haulscope.operators.timeline import ASSET_ARRIVALS
from haulscope.plans.readings import load_history, filter_with_asset_and_time
from haulscope.session import cached, run_concurrently
from haulscope.sources.batches import BatchTable
from haulscope.sources.topic import decode_records
from haulscope.streaming.job import CATCH_UP_FEED, INITIAL_VERSION, Feed, StreamJob

ALERT_INPUT_COLUMNS = ("event_time", *STATUS_COLUMNS)
ALERT_SCHEMA = "msg_offset bigint, asset_id string, event_time timestamp, alert_type string, message string"

DEFAULT_FIRST_START = datetime(2024, 3, 4, 8, tzinfo=UTC)
DEFAULT_HANDOVER = datetime(2024, 3, 3, 12, tzinfo=UTC)

# Called with a micro-batch's records, the subset that change an asset's state, and the batch ID.
ChangeHandler = Callable[[DataFrame, DataFrame, int], None]


def track_state_changes(
    job: StreamJob,
    records_df: DataFrame,
    handler: ChangeHandler,
    initial_state_df: DataFrame | None = None,
) -> None:
    """Track each asset's state across the stream and pass every batch's changes to ``handler``.

    The handler's rows have a boolean ``critical`` column in place of ``STATUS_COLUMNS``. Rows with
    a null ``asset_id`` do not affect state. ``initial_state_df`` lists the assets that start out
    stuck, and is read only on the job's first run.
    """
    state_table = job.snapshot("state/stuck_assets", "asset_id string")
    if initial_state_df is not None and state_table.version() is None:
        state_table.write(initial_state_df, INITIAL_VERSION)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_state_df = state_table.read(before=batch_id)
        changes_df = detect_state_changes(
            batch_df.filter("asset_id IS NOT NULL"), ASSET_ARRIVALS, prev_state_df
        )
        with cached(changes_df):
            run_concurrently(
                job.spark,
                lambda: handler(batch_df, changes_df, batch_id),
                lambda: state_table.write(
                    update_critical_assets(prev_state_df, changes_df), batch_id
                ),
            )

    flagged_df = records_df.withColumn("critical", is_critical()).drop(*STATUS_COLUMNS)
    job.each_batch_in_order(flagged_df, "alerts", process_batch)


def changes_to_alerts(changes_df: DataFrame) -> DataFrame:
    """Convert state changes to rows of ``ALERT_SCHEMA``."""
    return changes_df.select(
        "msg_offset", "asset_id", "event_time", *alert_columns(col("critical"))
    )


def start_alerts(
    job: StreamJob, records_df: DataFrame, initial_state_df: DataFrame | None = None
) -> BatchTable:
    """Append the alerts triggered by ``records_df`` to the job's ``alerts`` table."""
    alerts_table = job.table("alerts", ALERT_SCHEMA)

    def write_alerts(_: DataFrame, changes_df: DataFrame, batch_id: int) -> None:
        alerts_table.write(changes_to_alerts(changes_df), batch_id)

    track_state_changes(job, records_df, write_alerts, initial_state_df)
    return alerts_table


def find_stuck_assets_at(readings_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the assets whose latest reading before ``cutoff`` is critical."""
    latest_state = max_by(is_critical(), struct("event_time", "reading_id"))
    return (
        filter_with_asset_and_time(readings_df)
        .filter(col("event_time") < cutoff)
        .groupBy("asset_id")
        .agg(latest_state.alias("critical"))
        .filter("critical")
        .select("asset_id")
    )


def traffic_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Alert once when an asset in transit gets stuck in heavy traffic, and once when it clears."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        alerts_table = start_alerts(job, job.records(*ALERT_INPUT_COLUMNS))
    return alerts_table.read()


def traffic_alerts_from_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
    start_at: datetime = DEFAULT_FIRST_START,
) -> DataFrame:
    """Emit traffic alerts from ``start_at`` onward, skipping the backlog on the first run only."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        alerts_table = start_alerts(job, _records_since_first_start(job, start_at))
    return alerts_table.read()


def traffic_alerts_warm_start(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
    start_at: datetime = DEFAULT_HANDOVER,
) -> DataFrame:
    """Emit traffic alerts from ``start_at`` onward, bootstrapping state from historical data."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        initial_state_df = find_stuck_assets_at(load_history(spark, data_dir), start_at)
        alerts_table = start_alerts(
            job, _records_since_first_start(job, start_at), initial_state_df
        )
    return alerts_table.read()


def _records_since_first_start(job: StreamJob, start_at: datetime) -> DataFrame:
    """Stream records from the first run's saved ``start_at``, so restarts never skip records."""
    saved_start_at = job.first_time_setting("start_at", start_at)
    return decode_records(
        job.messages().filter(col("arrived_at") >= saved_start_at), *ALERT_INPUT_COLUMNS
    )
