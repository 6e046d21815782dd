"""Graph analytics on the fleet's lanes, modelled as a directed graph of places."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from haulscope.operators.graph import page_rank, shortest_paths
from haulscope.plans.trips import lane_performance
from haulscope.session import materialize

HUBS = 10


def find_fastest_paths(lanes: DataFrame, num_hubs: int = HUBS) -> DataFrame:
    """Compute shortest paths from each of the busiest origins, weighted by median travel time."""
    edges = _edges(lanes)
    hubs = (
        edges.groupBy(col("source").alias("origin"))
        .agg(F.sum("weight").alias("trips_out"))
        .orderBy(desc("trips_out"), "origin")
        .limit(num_hubs)
    )
    return shortest_paths(edges, hubs).selectExpr(
        "origin AS hub_place_id", "node AS place_id", "cost AS total_seconds", "legs"
    )


def score_places(lanes: DataFrame) -> DataFrame:
    """Compute each place's trip-weighted PageRank and its inbound and outbound trip counts."""
    edges = _edges(lanes)
    trip_counts = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, entered, went)"
        )
        .groupBy("node")
        .agg(F.sum("entered").alias("trips_in"), F.sum("went").alias("trips_out"))
    )
    return (
        page_rank(edges).join(trip_counts, "node").withColumnRenamed("node", "place_id")
    )


def lane_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest travel time from the ten busiest hubs to every reachable place."""
    return find_fastest_paths(lane_performance(spark, data_dir))


def place_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score places by how much fleet traffic passes through them."""
    return score_places(lane_performance(spark, data_dir))


def _edges(lanes: DataFrame) -> DataFrame:
    return materialize(
        lanes.selectExpr(
            "origin_place_id AS source",
            "destination_place_id AS target",
            "trips AS weight",
            "median_seconds AS cost",
        )
    )
