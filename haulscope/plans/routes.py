"""Rankings of the places where assets wait longest."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, first, unix_date

from haulscope.functions.clock import utc_week_start
from haulscope.functions.geo import is_valid_position
from haulscope.functions.numbers import safe_divide
from haulscope.operators.gazetteer import Gazetteer
from haulscope.operators.ranking import filter_top_ranks, with_rank
from haulscope.operators.skew import Lookup
from haulscope.plans.geocoding import (
    POSITION_COLUMNS,
    merge_cache_entries,
    replies_to_cache_entries,
)
from haulscope.plans.readings import load_gazetteer, load_history
from haulscope.session import (
    resolve_job_dir,
    materialize,
    materialize_with_metric,
    run_concurrently,
)
from haulscope.sources.tables import load, replace_table

ROUTE_RANKINGS_TABLE = "route_rankings"
TOP_RANKS = 10

# Smoothing prior: at this sample size, a city's mean and the fleet mean have equal weight.
PRIOR_WAIT_COUNT = 20

_WAIT_COLUMNS = ["reading_id", *POSITION_COLUMNS, "waiting_time"]


def mean_wait() -> Column:
    """Return the mean waiting time aggregate used to rank places."""
    return avg("waiting_time").alias("avg_waiting_time")


def rank_slowest_places(avg_waits: DataFrame, *partition_columns: str) -> DataFrame:
    """Keep ranks 1 to 10 by ``avg_waiting_time``. Ties at the cutoff can give over ten rows."""
    return filter_top_ranks(avg_waits, "avg_waiting_time", TOP_RANKS, partition_columns)


def rank_routes(readings: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return the top ten cities by mean waiting time. Fallback labels are ranked too."""
    labelled = gazetteer.label(readings.select(_WAIT_COLUMNS))
    return rank_slowest_places(labelled.groupBy("city").agg(mean_wait()))


def rank_routes_by_smoothed_wait(
    readings: DataFrame, gazetteer: Gazetteer
) -> DataFrame:
    """Return the top ten cities by ``expected_wait``, their mean shrunk towards the fleet mean.

    Smaller samples are shrunk more, so a single long wait cannot dominate the ranking.
    """
    waits = readings.filter(col("waiting_time") >= 0).select(_WAIT_COLUMNS)
    totals, fleet_mean = materialize_with_metric(
        gazetteer.label(waits)
        .groupBy("city")
        .agg(
            count("*").alias("readings"),
            mean_wait(),
            F.sum("waiting_time").alias("total"),
        ),
        safe_divide(F.sum("total"), F.sum("readings")),
    )
    prior_total = PRIOR_WAIT_COUNT * (fleet_mean or 0.0)
    expected_wait = (col("total") + prior_total) / (col("readings") + PRIOR_WAIT_COUNT)
    smoothed = totals.withColumn("expected_wait", expected_wait).drop("total")
    return filter_top_ranks(smoothed, "expected_wait", TOP_RANKS)


def rank_routes_by_week(readings: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return each week's top ten cities by mean wait, with their previous week's rank and mean."""
    waits = readings.dropna(subset=["event_time", "waiting_time"]).select(
        *_WAIT_COLUMNS, utc_week_start("event_time").alias("week_start")
    )
    avg_waits = materialize(
        gazetteer.label(waits)
        .groupBy("week_start", "city")
        .agg(count("*").alias("readings"), mean_wait())
    )
    ranked = with_rank(avg_waits, "avg_waiting_time", within=["week_start"])
    # Window partitions stay small: each city has one row per week.
    previous_week = (
        Window.partitionBy("city").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    return ranked.select(
        "*",
        first("rank").over(previous_week).alias("previous_rank"),
        first("avg_waiting_time").over(previous_week).alias("previous_avg"),
    ).filter(col("rank") <= TOP_RANKS)


def build_cached_label_lookup(cache_entries: DataFrame) -> Lookup:
    """Build a lookup from position to ``cached_city`` using the geocode cache."""
    return Lookup(
        cache_entries.select(*POSITION_COLUMNS, col("city").alias("cached_city")),
        POSITION_COLUMNS,
    )


def rank_routes_with_cache(
    readings: DataFrame, cache: Lookup, gazetteer: Gazetteer
) -> DataFrame:
    """Like :func:`rank_routes`, but a cached label for the exact position takes precedence."""
    labelled = gazetteer.label(cache.attach(readings.select(_WAIT_COLUMNS)))
    return rank_slowest_places(
        labelled.groupBy(coalesce("cached_city", "city").alias("city")).agg(
            count("*").alias("readings"),
            count("cached_city").alias("cached_readings"),
            mean_wait(),
        )
    )


def find_uncached_positions(readings: DataFrame, cache: Lookup) -> DataFrame:
    """Return the distinct valid positions missing from the cache, with their reading counts."""
    valid = readings.filter(is_valid_position())
    return cache.attach(
        valid.groupBy(POSITION_COLUMNS).agg(count("*").alias("readings")), "anti"
    )


def route_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the ten places with the longest mean waiting time, and store the ranking."""
    ranking = rank_routes(
        load_history(spark, data_dir), load_gazetteer(spark, data_dir)
    )
    return replace_table(
        ranking, f"{resolve_job_dir(spark, out_dir)}/{ROUTE_RANKINGS_TABLE}"
    )


def route_ranking_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten places by mean waiting time, smoothed to account for small samples."""
    return rank_routes_by_smoothed_wait(
        load_history(spark, data_dir), load_gazetteer(spark, data_dir)
    )


def weekly_route_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's top ten places by mean waiting time and compare with the previous week."""
    return rank_routes_by_week(
        load_history(spark, data_dir), load_gazetteer(spark, data_dir)
    )


def route_ranking_cached(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank places, preferring cached geocoder labels, and store the uncached positions."""
    readings = load_history(spark, data_dir)
    cache_entries = replies_to_cache_entries(load(spark, data_dir, "geocoder_replies"))
    cache, gazetteer = run_concurrently(
        spark,
        lambda: build_cached_label_lookup(merge_cache_entries(cache_entries)),
        lambda: load_gazetteer(spark, data_dir),
    )
    cache_misses = find_uncached_positions(readings, cache)
    replace_table(
        cache_misses, f"{resolve_job_dir(spark, out_dir)}/positions_to_look_up"
    )
    return rank_routes_with_cache(readings, cache, gazetteer)
