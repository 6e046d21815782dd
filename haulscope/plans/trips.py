"""Reconstruct shipment trips from readings and aggregate them into origin-destination lanes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, when

from haulscope.functions.clock import seconds_between
from haulscope.functions.rules import is_delayed, is_in_transit
from haulscope.operators.gazetteer import Gazetteer
from haulscope.operators.ranking import exact_quantiles
from haulscope.operators.timeline import ASSET_HISTORY
from haulscope.plans.readings import load_history, filter_valid_fixes
from haulscope.session import materialize, run_concurrently
from haulscope.sources.tables import load

LANE_KEYS = ["origin_place_id", "destination_place_id"]


def filter_fixes_with_status(readings: DataFrame) -> DataFrame:
    """Return valid fixes with a non-null shipment status, the input to trip reconstruction."""
    return filter_valid_fixes(readings).filter(col("shipment_status").isNotNull())


def find_trips(readings: DataFrame) -> DataFrame:
    """Return one row per run of in-transit fixes, bounded by the fixes before and after the run.

    ``trip_id`` is the departure's reading_id. Runs missing either boundary fix are dropped.
    """
    runs = ASSET_HISTORY.runs(
        filter_fixes_with_status(readings).withColumn(
            "on_road", when(is_in_transit(), True)
        ),
        same="on_road",
        before=["reading_id", "event_time", "latitude", "longitude"],
        after=["event_time", "latitude", "longitude"],
        sums={"delays": is_delayed().cast("int")},
    )
    return runs.dropna(subset=["before_event_time", "after_event_time"]).select(
        col("before_reading_id").alias("trip_id"),
        "asset_id",
        col("before_event_time").alias("departed_at"),
        col("after_event_time").alias("ended_at"),
        seconds_between("before_event_time", "after_event_time").alias(
            "duration_seconds"
        ),
        col("before_latitude").alias("origin_latitude"),
        col("before_longitude").alias("origin_longitude"),
        col("after_latitude").alias("destination_latitude"),
        col("after_longitude").alias("destination_longitude"),
        "readings",
        "delays",
    )


def find_trips_with_places(readings: DataFrame, places: DataFrame) -> DataFrame:
    """Return all trips with their origin and destination place IDs, null where no place matches."""
    trips, gazetteer = run_concurrently(
        readings.sparkSession,
        lambda: materialize(find_trips(readings)),
        lambda: Gazetteer(places),
    )
    for endpoint in ("origin", "destination"):
        geocoded = gazetteer.nearest(
            trips, f"{endpoint}_latitude", f"{endpoint}_longitude"
        )
        trips = geocoded.withColumnRenamed("place_id", f"{endpoint}_place_id").drop(
            "distance_km"
        )
    return trips


def filter_lane_trips(trips: DataFrame) -> DataFrame:
    """Return trips whose origin and destination place IDs are non-null and different."""
    return trips.filter(col("origin_place_id") != col("destination_place_id"))


def compute_lane_metrics(trips: DataFrame) -> DataFrame:
    """Compute volume, median and p90 duration, and share of delayed trips per directed lane."""
    lane_trips = filter_lane_trips(
        materialize(trips.select(*LANE_KEYS, "asset_id", "duration_seconds", "delays"))
    )
    volumes = lane_trips.groupBy(LANE_KEYS).agg(
        count("*").alias("trips"),
        count_distinct("asset_id").alias("assets"),
        avg((col("delays") > 0).cast("int")).alias("delayed_share"),
    )
    quantiles = {"median_seconds": 0.5, "p90_seconds": 0.9}
    durations = exact_quantiles(lane_trips, LANE_KEYS, "duration_seconds", quantiles)
    return volumes.join(durations, LANE_KEYS).select(
        *LANE_KEYS, "trips", "assets", *quantiles, "delayed_share"
    )


def shipment_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct shipment trips with their origin, destination, timestamps and delay counts."""
    trips = find_trips_with_places(
        load_history(spark, data_dir), load(spark, data_dir, "places")
    )
    time_cols = ["departed_at", "ended_at", "duration_seconds"]
    return trips.select(
        "trip_id", "asset_id", *time_cols, *LANE_KEYS, "readings", "delays"
    )


def lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lanes by volume, travel time and share of delayed trips."""
    return compute_lane_metrics(shipment_trips(spark, data_dir))
