"""Forecasts of waiting time, trip duration and next week's congestion."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    when,
)

from haulscope.functions.clock import HOUR, floor_time
from haulscope.functions.geo import great_circle_km, is_fix, map_cell
from haulscope.functions.rules import is_heavy, is_in_transit
from haulscope.models import features
from haulscope.models.effects import Factor, GroupEffects
from haulscope.models.evaluation import DEFAULT_SPLIT, report_quality, split_by_time
from haulscope.operators.skew import Lookup
from haulscope.plans.readings import load_history
from haulscope.plans.trips import LANE_KEYS, filter_lane_trips, find_trips_with_places
from haulscope.session import resolve_job_dir, materialize
from haulscope.sources.tables import load, replace_table

_WAIT_FACTORS = (
    Factor(("situation",), prior_rows=1),
    Factor(("asset_id",), prior_rows=10),
    Factor(("area", "on_road"), prior_rows=10),
    Factor(("time_slot",), prior_rows=50),
)
_TRIP_FACTORS = (
    Factor(("time_slot",), prior_rows=3),
    Factor(("asset_id",), prior_rows=3),
    Factor(tuple(LANE_KEYS), prior_rows=5),
)
_CONGESTION_FACTORS = (
    Factor(("time_slot",), prior_rows=10),
    Factor(("cell_y", "cell_x"), prior_rows=50),
    Factor(("cell_y", "cell_x", "time_slot"), prior_rows=50),
)

# A trip's nominal duration is its great-circle distance plus a local-road allowance, divided by
# the nominal speed. The actual-to-nominal ratio is clipped to _EXTREME_FACTOR in either direction
# to limit the influence of outliers, such as those caused by tracker failures.
_NOMINAL_KMH = 55.0
_LOCAL_ROADS_KM = 5.0
_EXTREME_FACTOR = 2.5


def predict_waits(train_readings: DataFrame, test_readings: DataFrame) -> DataFrame:
    """Predict the waiting time of each test reading from its status, asset, location and time.

    Effects are additive on a log scale, so the long tail does not bias predictions upwards.
    """

    def build_features(readings: DataFrame) -> DataFrame:
        return readings.select(
            "reading_id",
            "asset_id",
            _valid_wait().alias("actual"),
            features.combined_status().alias("situation"),
            features.grid_cell(cells_per_degree=8).alias("area"),
            is_in_transit().alias("on_road"),
            features.time_slot().alias("time_slot"),
        )

    labelled = build_features(train_readings).filter("actual IS NOT NULL")
    train_df = labelled.withColumn("log_wait", log1p("actual"))
    scored_df = GroupEffects.fit(train_df, "log_wait", _WAIT_FACTORS).estimate(
        build_features(test_readings)
    )
    prediction = greatest(expm1("estimate"), lit(0.0))
    return scored_df.select("reading_id", "actual", prediction.alias("predicted_wait"))


def predict_trip_durations(
    readings: DataFrame, places: DataFrame, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Predict durations of trips departing at or after ``split``, using departure-time features."""
    trips = filter_lane_trips(materialize(find_trips_with_places(readings, places)))
    place_lookup = Lookup(places.select("place_id", "plat", "plon"), ["place_id"])
    for endpoint in ("origin", "destination"):
        joined = place_lookup.attach(
            trips.withColumn("place_id", col(f"{endpoint}_place_id"))
        )
        trips = joined.withColumnsRenamed(
            {"plat": f"{endpoint}_plat", "plon": f"{endpoint}_plon"}
        )

    distance_km = great_circle_km(
        "origin_plat", "origin_plon", "destination_plat", "destination_plon"
    )
    nominal_seconds = (distance_km + _LOCAL_ROADS_KM) / _NOMINAL_KMH * HOUR
    trips = trips.withColumn("time_slot", features.time_slot("departed_at"))
    duration_ratio = _clamp(
        col("duration_seconds") / nominal_seconds, 1 / _EXTREME_FACTOR, _EXTREME_FACTOR
    )
    train_df = trips.filter(col("ended_at") < split).withColumn(
        "log_slowness", log(duration_ratio)
    )
    return (
        GroupEffects.fit(train_df, "log_slowness", _TRIP_FACTORS)
        .estimate(trips.filter(col("departed_at") >= split))
        .select(
            "trip_id",
            col("duration_seconds").alias("actual_seconds"),
            (nominal_seconds * exp("estimate")).alias("predicted_seconds"),
        )
    )


def forecast_congestion(
    readings: DataFrame, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Return forecast and actual heavy-traffic shares per one-degree cell and test-period hour."""
    road_fixes = readings.filter(is_fix() & is_in_transit()).select(
        "event_time", *map_cell(1), is_heavy().cast("double").alias("heavy")
    )
    train_df, test_df = split_by_time(road_fixes, split)
    model = GroupEffects.fit(
        train_df.withColumn("time_slot", features.time_slot()),
        "heavy",
        _CONGESTION_FACTORS,
    )
    hour_start = floor_time("event_time", HOUR).alias("hour_start")
    actuals = test_df.groupBy("cell_y", "cell_x", hour_start).agg(
        count("*").alias("readings"), avg("heavy").alias("actual_share")
    )
    return model.estimate(
        actuals.withColumn("time_slot", features.time_slot("hour_start"))
    ).select(
        *actuals.columns, _clamp(col("estimate"), 0.0, 1.0).alias("forecast_share")
    )


def waiting_time_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Train the waiting time model, score the test set and report evaluation metrics."""
    job_dir = resolve_job_dir(spark, out_dir)
    train_df, test_df = split_by_time(load_history(spark, data_dir), split)
    predictions = replace_table(
        predict_waits(train_df, test_df), f"{job_dir}/wait_predictions"
    )
    baseline_wait = train_df.agg(percentile_approx(_valid_wait(), 0.5)).scalar()
    report_quality(
        predictions.withColumn("usual_wait", baseline_wait),
        f"{job_dir}/wait_prediction_quality",
        mean_absolute_error=avg(F.abs(col("predicted_wait") - col("actual"))),
        baseline_mean_absolute_error=avg(F.abs(col("usual_wait") - col("actual"))),
    )
    return predictions


def trip_duration_prediction(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Predict each trip's duration at departure to provide arrival estimates."""
    places = load(spark, data_dir, "places")
    return predict_trip_durations(load_history(spark, data_dir), places, split)


def congestion_forecast(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Forecast the share of heavy traffic for each map cell and hour of the coming week."""
    return forecast_congestion(load_history(spark, data_dir), split)


def _valid_wait() -> Column:
    return when(col("waiting_time") >= 0, col("waiting_time"))


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
