"""Shipment delay analysis by reason, location and operating conditions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
)

from haulscope.functions.clock import utc_hour_of_day
from haulscope.functions.numbers import safe_divide
from haulscope.functions.rules import has_reason, is_delayed
from haulscope.operators.gazetteer import Gazetteer
from haulscope.operators.ranking import top_n_per_group
from haulscope.plans.readings import load_gazetteer, load_history
from haulscope.session import resolve_job_dir, materialize_with_metric
from haulscope.sources.tables import replace_table

TOP_DELAYS_TABLE = "top_delays"
TOP_REASONS = 5
REASON_COLUMN = "logistics_delay_reason"


def filter_delays_with_reason(readings: DataFrame) -> DataFrame:
    """Return the delayed readings that have a delay reason."""
    return readings.filter(is_delayed() & has_reason())


def select_top_reasons(counts: DataFrame) -> DataFrame:
    """Return the top five reasons by ``count``, breaking ties by reason in ascending order."""
    return (
        counts.select(REASON_COLUMN, "count")
        .orderBy(desc("count"), REASON_COLUMN)
        .limit(TOP_REASONS)
    )


def rank_delay_reasons(readings: DataFrame) -> DataFrame:
    """Return the five most frequent delay reasons with their counts."""
    return select_top_reasons(
        filter_delays_with_reason(readings).groupBy(REASON_COLUMN).count()
    )


def rank_reasons_by_city(readings: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return the top five reasons per city label; ``lift`` is the city share over the fleet-wide share."""
    delays = filter_delays_with_reason(readings).select(
        "reading_id", "latitude", "longitude", REASON_COLUMN
    )
    counts, fleet_delays = materialize_with_metric(
        gazetteer.label(delays)
        .groupBy("city", REASON_COLUMN)
        .agg(count("*").alias("delays")),
        F.sum("delays"),
    )
    per_city = counts.groupBy("city").agg(F.sum("delays").alias("city_delays"))
    per_reason = counts.groupBy(REASON_COLUMN).agg(
        F.sum("delays").alias("reason_delays")
    )
    share = safe_divide("delays", "city_delays")
    return (
        top_n_per_group(
            counts, [desc("delays"), REASON_COLUMN], TOP_REASONS, within=["city"]
        )
        .join(per_city, "city")
        .join(per_reason, REASON_COLUMN)
        .select(
            "city",
            REASON_COLUMN,
            "position",
            "delays",
            share.alias("share"),
            safe_divide(
                share, safe_divide("reason_delays", lit(fleet_delays or 0))
            ).alias("lift"),
        )
    )


def build_delay_cube(readings: DataFrame) -> DataFrame:
    """Aggregate delay rate and waiting time by traffic, shipment status and hour, with all subtotals.

    ``rolled_up`` is the grouping ID, with bits 4, 2 and 1 set when the respective dimension is rolled
    up. Readings are pre-aggregated by asset and all dimensions, so only those rows are expanded eightfold.
    """
    dimensions = ["traffic_status", "shipment_status", "hour_of_day"]
    per_asset = (
        readings.withColumn("hour_of_day", utc_hour_of_day("event_time"))
        .groupBy(*dimensions, "asset_id")
        .agg(
            count("*").alias("own_readings"),
            count_if(is_delayed()).alias("own_delays"),
            F.sum("waiting_time").alias("total_wait"),
            count("waiting_time").alias("waits"),
        )
    )
    measures = {
        "readings": F.sum("own_readings"),
        "delays": F.sum("own_delays"),
        "delay_rate": safe_divide(F.sum("own_delays"), F.sum("own_readings")),
        "avg_waiting_time": safe_divide(F.sum("total_wait"), F.sum("waits")),
        "assets": count_distinct("asset_id"),
    }
    return (
        per_asset.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("rolled_up", *dimensions, *measures)
    )


def top_delay_reasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the five most frequent delay reasons and overwrite the output table with them."""
    reasons = rank_delay_reasons(load_history(spark, data_dir))
    return replace_table(
        reasons, f"{resolve_job_dir(spark, out_dir)}/{TOP_DELAYS_TABLE}"
    )


def city_delay_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top delay reasons per city and their lift over the fleet-wide baseline."""
    return rank_reasons_by_city(
        load_history(spark, data_dir), load_gazetteer(spark, data_dir)
    )


def delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break delays and waiting time down by traffic, shipment status and hour of day."""
    return build_delay_cube(load_history(spark, data_dir))
