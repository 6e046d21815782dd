"""Historical congestion analysis: alerts, episodes, place rankings and status transitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
    zeroifnull,
)

from haulscope.functions.clock import MINUTE, seconds_between, utc_hour_of_day
from haulscope.functions.rules import (
    MAX_GAP_SECONDS,
    alert_columns,
    is_critical,
    is_delayed,
)
from haulscope.operators.alerts import detect_state_changes
from haulscope.operators.gazetteer import Gazetteer
from haulscope.operators.ranking import exact_quantiles, with_rank
from haulscope.operators.timeline import ASSET_HISTORY
from haulscope.plans.readings import (
    load_gazetteer,
    load_history,
    filter_with_asset_and_time,
)
from haulscope.session import resolve_job_dir, materialize
from haulscope.sources.tables import replace_table

HOLD_OFF_MINUTES = (0, 2, 5, 10, 15, 30)


def find_alert_transitions(readings: DataFrame) -> DataFrame:
    """Return the readings where an asset enters or exits the ``critical`` state."""
    return detect_state_changes(
        filter_with_asset_and_time(readings).withColumn("critical", is_critical()),
        ASSET_HISTORY,
    )


def find_episodes(readings: DataFrame) -> DataFrame:
    """Return one row per run of an asset's consecutive critical readings, with its start position.

    An episode clears at the asset's next reading, and stays open if there is none.
    """
    runs = ASSET_HISTORY.runs(
        filter_with_asset_and_time(readings).withColumn(
            "stuck", when(is_critical(), True)
        ),
        same="stuck",
        first=["reading_id", "event_time", "latitude", "longitude"],
        after=["event_time"],
        sums={"delays": is_delayed().cast("int")},
        maxima={"max_waiting_time": col("waiting_time")},
    )
    return runs.select(
        col("first_reading_id").alias("reading_id"),
        "asset_id",
        col("first_event_time").alias("started_at"),
        col("after_event_time").alias("cleared_at"),
        seconds_between("first_event_time", "after_event_time").alias(
            "duration_seconds"
        ),
        "readings",
        "delays",
        "max_waiting_time",
        col("first_latitude").alias("latitude"),
        col("first_longitude").alias("longitude"),
    )


def rank_congested_places(episodes: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Rank every city label that has an episode by the total duration of its cleared episodes."""
    labelled = materialize(
        gazetteer.label(episodes).select("city", "asset_id", "duration_seconds")
    )
    totals = labelled.groupBy("city").agg(
        count("*").alias("episodes"),
        count_if(col("duration_seconds").isNull()).alias("open_episodes"),
        count_distinct("asset_id").alias("assets"),
        zeroifnull(F.sum("duration_seconds")).alias("stuck_seconds"),
    )
    medians = exact_quantiles(
        labelled, ["city"], "duration_seconds", {"median_seconds": 0.5}
    )
    city_stats = materialize(totals.join(medians.drop("n"), "city", "left"))
    return with_rank(city_stats, "stuck_seconds")


def summarize_alerts_by_hold_off(episodes: DataFrame) -> DataFrame:
    """Count raised and suppressed alerts per hold-off, the minimum episode duration for an alert.

    ``missed_delays`` counts the delayed readings in suppressed episodes.
    """
    is_suppressed = (
        col("duration_seconds") < col("hold_off_minutes") * MINUTE
    ).eqNullSafe(True)
    return (
        episodes.withColumn("hold_off_minutes", explode(lit(list(HOLD_OFF_MINUTES))))
        .groupBy("hold_off_minutes")
        .agg(
            count_if(~is_suppressed).alias("alerts"),
            count_if(is_suppressed).alias("suppressed_alerts"),
            F.sum(when(is_suppressed, 0).otherwise(col("delays"))).alias(
                "covered_delays"
            ),
            F.sum(when(is_suppressed, col("delays")).otherwise(0)).alias(
                "missed_delays"
            ),
        )
    )


def compute_transition_probabilities(readings: DataFrame) -> DataFrame:
    """Compute traffic status transition counts and probabilities per hour of day."""
    reading_pairs = ASSET_HISTORY.with_next(
        filter_with_asset_and_time(readings), "event_time", "traffic_status"
    )
    counts = (
        reading_pairs.filter(
            seconds_between("event_time", "next_event_time") <= MAX_GAP_SECONDS
        )
        .dropna(subset=["traffic_status", "next_traffic_status"])
        .groupBy(
            utc_hour_of_day("event_time").alias("hour_of_day"),
            col("traffic_status").alias("from_status"),
            col("next_traffic_status").alias("to_status"),
        )
        .agg(count("*").alias("transitions"))
    )
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("hour_of_day", "from_status")
    )
    return counts.withColumn("probability", col("transitions") / total_outgoing)


def traffic_alerts_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute traffic alerts over the full history and overwrite the stored table."""
    alerts = find_alert_transitions(load_history(spark, data_dir)).select(
        "reading_id", "asset_id", "event_time", *alert_columns(col("critical"))
    )
    return replace_table(alerts, f"{resolve_job_dir(spark, out_dir)}/alert_history")


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each traffic alert with the reading that clears it, to measure congestion duration."""
    return find_episodes(load_history(spark, data_dir)).drop("latitude", "longitude")


def congestion_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank places by the total time that assets spend stuck in traffic there."""
    episodes = find_episodes(load_history(spark, data_dir))
    return rank_congested_places(episodes, load_gazetteer(spark, data_dir))


def alert_hold_off_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many alerts each hold-off period would suppress and how many delays it would miss."""
    return summarize_alerts_by_hold_off(find_episodes(load_history(spark, data_dir)))


def traffic_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate for each hour of the day how likely traffic is to worsen or clear."""
    return compute_transition_probabilities(load_history(spark, data_dir))
