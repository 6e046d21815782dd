"""Live tables for dashboards: latest states, asset scores, slowest places and delay reasons."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, struct

from haulscope.functions.clock import HOUR, floor_time, seconds_between, utc_day
from haulscope.functions.numbers import finite_or_null, safe_divide
from haulscope.functions.rules import is_critical
from haulscope.operators.ranking import top_n_per_group
from haulscope.plans.delays import REASON_COLUMN, TOP_REASONS, filter_delays_with_reason
from haulscope.plans.readings import load_gazetteer, load_history
from haulscope.plans.routes import rank_slowest_places
from haulscope.plans.scores import (
    TOTALS_SCHEMA,
    score_columns,
    merge_totals_aggs,
    usage_totals_aggs,
)
from haulscope.session import cached
from haulscope.streaming.job import CATCH_UP_FEED, INITIAL_VERSION, Feed, StreamJob
from haulscope.streaming.settling import FinalizingTable, latest_arrival_time
from haulscope.streaming.windows import ALLOWED_SKEW_SECONDS

DEFAULT_CUTOFF = datetime(2024, 3, 4, tzinfo=UTC)

# Column order matters: the first columns after asset_id are the sort key for the latest record.
_LATEST_STATE_SCHEMA = (
    "asset_id string, event_time timestamp, arrived_at timestamp, msg_offset bigint, "
    "latitude double, longitude double, shipment_status string, traffic_status string"
)
_SERVING_TOTALS_SCHEMA = f"asset_id string, {TOTALS_SCHEMA}, live_readings bigint"
_LEADERBOARD_SCHEMA = f"day date, {REASON_COLUMN} string, count bigint, position int"


def newest_per_asset(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return each asset's latest row by event time, so late messages cannot overwrite newer state."""
    return (
        records.select(stored.columns)
        .union(stored)
        .groupBy("asset_id")
        .agg(F.max(struct(*stored.columns[1:])).alias("newest"))
        .select("asset_id", "newest.*")
    )


def compute_layer_totals(readings: DataFrame, is_live: bool) -> DataFrame:
    """Aggregate each asset's score totals and its number of live readings."""
    return readings.groupBy("asset_id").agg(
        *usage_totals_aggs(finite_or_null("asset_utilization")),
        count_if(lit(is_live)).alias("live_readings"),
    )


def add_live_totals(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Merge a micro-batch's totals into the stored totals."""
    return (
        compute_layer_totals(records, is_live=True)
        .unionByName(stored)
        .groupBy("asset_id")
        .agg(*merge_totals_aggs(), F.sum("live_readings").alias("live_readings"))
    )


def refresh_reason_boards(boards: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Re-rank each day's top delay reasons using the updated counts.

    Counts only increase, so only the previous top reasons and the updated ones need to be ranked.
    """
    candidates = (
        new_counts.union(boards.select(new_counts.columns))
        .groupBy("day", REASON_COLUMN)
        .agg(F.max("count").alias("count"))
    )
    return top_n_per_group(
        candidates, [desc("count"), REASON_COLUMN], TOP_REASONS, within=["day"]
    )


def asset_latest_state_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Maintain a live table of each asset's latest position and status."""
    state_columns = [
        "event_time",
        "latitude",
        "longitude",
        "shipment_status",
        "traffic_status",
    ]
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        latest = job.snapshot("latest_states", _LATEST_STATE_SCHEMA)
        within_skew = (
            seconds_between("arrived_at", "event_time") <= ALLOWED_SKEW_SECONDS
        )
        job.keep_up(
            job.records(*state_columns).filter(within_skew),
            "latest_states",
            latest,
            newest_per_asset,
        )
    return latest.read().select(
        "asset_id", "msg_offset", *state_columns, is_critical().alias("is_critical")
    )


def serving_asset_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Serve current asset scores from the history before ``cutoff`` and the stream from then on."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        cutoff = job.first_time_setting("cutoff", cutoff)
        is_live = col("event_time") >= cutoff
        totals = job.snapshot("asset_totals", _SERVING_TOTALS_SCHEMA)
        if totals.version() is None:
            history = load_history(spark, data_dir).filter(
                col("event_time").isNull() | ~is_live
            )
            totals.write(compute_layer_totals(history, is_live=False), INITIAL_VERSION)
        live_records = job.records(
            "event_time", "asset_utilization", "logistics_delay"
        ).filter(is_live)
        job.keep_up(live_records, "asset_totals", totals, add_live_totals)
    batch_readings = (col("readings") - col("live_readings")).alias("batch_readings")
    return totals.read().select(
        "asset_id", batch_readings, "live_readings", *score_columns()
    )


def top_delay_reasons_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Maintain a leaderboard of each day's top five delay reasons, including late messages.

    Records are counted however late they arrive, so the state per day and reason never expires.
    """
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        leaderboards = job.snapshot("reason_boards", _LEADERBOARD_SCHEMA)
        counts = (
            filter_delays_with_reason(
                job.records("event_time", "logistics_delay", REASON_COLUMN)
            )
            .filter((col(REASON_COLUMN) != "") & col("event_time").isNotNull())
            .groupBy(utc_day("event_time").alias("day"), REASON_COLUMN)
            .count()
        )
        job.keep_up(
            counts, "reason_boards", leaderboards, refresh_reason_boards, mode="update"
        )
    return leaderboards.read()


def route_ranking_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Reverse geocode live readings and rank the ten slowest places per hour."""
    gazetteer = load_gazetteer(spark, data_dir)

    def rank_by_avg_wait(totals: DataFrame) -> DataFrame:
        averages = totals.withColumn("avg_waiting_time", safe_divide("total_wait", "n"))
        return rank_slowest_places(averages, "hour_start")

    with StreamJob(spark, data_dir, out_dir, feed) as job:
        rankings = FinalizingTable(
            job,
            "hourly_rankings",
            schema="hour_start timestamp, city string, n bigint, avg_waiting_time double, rank int",
            open_schema="hour_start timestamp, city string, n bigint, total_wait double",
            present=rank_by_avg_wait,
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                geocoded_waits = gazetteer.label(batch_df).select(
                    floor_time("arrived_at", HOUR).alias("hour_start"),
                    "city",
                    lit(1).alias("n"),
                    col("waiting_time").alias("total_wait"),
                )
                totals = (
                    geocoded_waits.unionByName(rankings.left_open(batch_id))
                    .groupBy("hour_start", "city")
                    .agg(F.sum("n").alias("n"), F.sum("total_wait").alias("total_wait"))
                )
                is_closed = col("hour_start") < floor_time(
                    latest_arrival_time(batch_df), HOUR
                )
                rankings.write(totals, is_closed, batch_id)

        records = job.records("latitude", "longitude", "waiting_time")
        valid_records = records.filter(finite_or_null("waiting_time").isNotNull())
        job.each_batch_in_order(valid_records, "hourly_rankings", process_batch)
    return rankings.read()
