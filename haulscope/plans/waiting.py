"""Historical waiting time analysis: window averages, percentiles and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, timestamp_millis

from haulscope.functions.clock import add_seconds, utc_day
from haulscope.operators.gazetteer import Gazetteer
from haulscope.operators.ranking import (
    exact_quantiles,
    value_at,
    with_cumulative_counts,
)
from haulscope.operators.skew import Lookup
from haulscope.operators.wait_windows import (
    WINDOW_SECONDS,
    build_wait_reports,
    aggregate_wait_totals,
)
from haulscope.plans.readings import (
    load_gazetteer,
    load_history,
    filter_with_asset_and_time,
)
from haulscope.session import resolve_job_dir
from haulscope.sources.tables import write_partitions

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Outlier detection: the minimum sample size per place, and the threshold in IQRs above Q3.
MIN_WAITS_PER_PLACE = 20
IQR_MULTIPLIER = 3


def find_wait_outliers(readings: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return readings whose waiting time exceeds Tukey's upper outer fence for their place."""
    waits = readings.filter(col("waiting_time").isNotNull()).select(
        "reading_id", "asset_id", "latitude", "longitude", "waiting_time"
    )
    geocoded = gazetteer.nearest(waits)
    quartiles = exact_quantiles(
        geocoded, ["place_id"], "waiting_time", {"q1": 0.25, "q3": 0.75}
    )
    quartile_lookup = Lookup(
        quartiles.filter(col("n") >= MIN_WAITS_PER_PLACE), ["place_id"]
    )
    upper_fence = col("q3") + IQR_MULTIPLIER * (col("q3") - col("q1"))
    return (
        quartile_lookup.attach(geocoded, "inner")
        .filter(col("waiting_time") > upper_fence)
        .select("reading_id", "asset_id", "place_id", "waiting_time", "q1", "q3")
    )


def compute_wait_percentiles(readings: DataFrame) -> DataFrame:
    """Compute nearest-rank waiting time percentiles per asset and for the fleet.

    Waiting times are whole minutes, so a histogram is smaller than a quantile sketch, can be
    aggregated in parallel and gives exact results.
    """
    group_cols = ["scope", "asset_id"]
    wait_col = "waiting_time"
    histograms = (
        readings.filter(col(wait_col).isNotNull())
        .groupBy("asset_id", wait_col)
        .count()
        .selectExpr(
            wait_col,
            "count",
            "stack(2, 'asset', asset_id, 'fleet') AS (scope, asset_id)",
        )
        .groupBy(*group_cols, wait_col)
        .agg(F.sum("count").alias("count"))
    )
    ranks = {
        name: ceil(col("n") * quantile) - 1 for name, quantile in PERCENTILES.items()
    }
    return (
        with_cumulative_counts(histograms, group_cols, wait_col)
        .groupBy(*group_cols, "n")
        .agg(*(value_at(wait_col, rank).alias(name) for name, rank in ranks.items()))
    )


def wait_windows_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute five-minute waiting time averages and overwrite the affected day partitions."""
    reports = build_wait_reports(
        aggregate_wait_totals(
            filter_with_asset_and_time(load_history(spark, data_dir)), "event_time"
        )
    )
    window_start = add_seconds(timestamp_millis("window_end_ms"), -WINDOW_SECONDS)
    path = f"{resolve_job_dir(spark, out_dir)}/wait_windows"
    write_partitions(reports.withColumn("day", utc_day(window_start)), path, "day")
    return spark.read.schema(reports.schema).parquet(path).drop("day")


def wait_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find waiting time outliers per place, since a few extreme values can distort a ranking."""
    return find_wait_outliers(
        load_history(spark, data_dir), load_gazetteer(spark, data_dir)
    )


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report waiting time percentiles per asset and fleet-wide, since averages hide the tail."""
    return compute_wait_percentiles(load_history(spark, data_dir))
