"""Detect days on which an asset deviates from its own baseline, as an early fault indicator."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    median,
    percentile_approx,
    struct,
    when,
)

from haulscope.functions.clock import HOUR, seconds_between, utc_day
from haulscope.functions.geo import great_circle_km, is_fix
from haulscope.functions.numbers import safe_divide
from haulscope.functions.rules import MAX_GAP_SECONDS, is_in_transit
from haulscope.operators.timeline import ASSET_HISTORY
from haulscope.plans.readings import load_history, filter_with_asset_and_time
from haulscope.plans.tracks import exceeds_max_speed
from haulscope.session import materialize

# Minimum readings for a daily mean to be scored, and minimum days to establish a baseline.
MIN_DAY_READINGS = 10
MIN_DAYS = 5

# A day is abnormal if any metric's robust z-score against the asset's median exceeds this.
ABNORMAL_SCORE = 4.0

# Operational metrics. Each is a rate or a mean and can be anomalous in either direction.
ANOMALY_METRICS = (
    "avg_utilization",
    "avg_waiting_time",
    "road_speed_kmh",
    "seconds_per_report",
)

# Tracker health metrics and the direction that indicates a fault. Exempt from MIN_DAY_READINGS.
REPORTING_METRIC_DIRECTIONS = {"silent_road_hours": 1, "readings": -1}

_MIN_ROAD_SECONDS = 900

# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826

# Floor on the log-scale standard deviation, roughly a fraction of the metric's value. Trackers
# report at such regular intervals that one lost report would otherwise be flagged as a fault.
_MIN_STDDEV = 0.08

# A short working day is not a fault, so only a large drop in the reading count is flagged.
_MIN_READINGS_STDDEV = 0.5


def compute_daily_metrics(readings: DataFrame) -> DataFrame:
    """Aggregate utilization, waiting time, speed and reporting metrics per asset and UTC day.

    An in-transit reporting gap is attributed entirely to the day on which it starts. If the asset
    never reports again, the gap extends to the end of the history.
    """
    positions = {name: when(is_fix(), col(name)) for name in ("latitude", "longitude")}
    valid_readings = filter_with_asset_and_time(readings)
    intervals = ASSET_HISTORY.with_next(
        valid_readings.withColumns(positions), "event_time", *positions
    )
    gap = seconds_between("event_time", "next_event_time")
    km = great_circle_km("latitude", "longitude", "next_latitude", "next_longitude")
    is_online = gap <= MAX_GAP_SECONDS
    is_duplicate = gap == 0
    is_driving = (
        is_online
        & is_in_transit()
        & ~exceeds_max_speed(km, "event_time", "next_event_time")
    )
    max_event_time = valid_readings.agg(F.max("event_time")).scalar()
    filled_gap = coalesce(gap, seconds_between("event_time", max_event_time))
    outage_hours = when(
        is_in_transit() & (filled_gap > MAX_GAP_SECONDS), filled_gap / HOUR
    ).otherwise(0.0)
    intervals = intervals.withColumn("silence", outage_hours)
    road_seconds = F.sum(when(is_driving, gap))
    speed = safe_divide(F.sum(when(is_driving, km)) * HOUR, road_seconds)

    utilization = col("asset_utilization")
    wait = col("waiting_time")
    return intervals.groupBy("asset_id", utc_day("event_time").alias("day")).agg(
        count("*").alias("readings"),
        avg(when(utilization.between(0, 100), utilization)).alias("avg_utilization"),
        avg(when(wait >= 0, wait)).alias("avg_waiting_time"),
        when(road_seconds >= _MIN_ROAD_SECONDS, speed).alias("road_speed_kmh"),
        avg(when(is_online & ~is_duplicate, gap)).alias("seconds_per_report"),
        F.sum("silence").alias("silent_road_hours"),
    )


def score_days(days: DataFrame) -> DataFrame:
    """Add ``score``, ``main_sign`` (the highest-scoring metric) and ``is_abnormal`` to each day.

    Scores are robust z-scores of the log-scaled metrics against the asset's own median. The
    asset's MAD is floored at the fleet's, since a small sample can have low variance by chance.
    Medians keep outliers from shifting the baseline. Assets without a baseline get null scores.
    """
    # Each window partition has one row per day, regardless of the asset's reading volume.
    asset_window = Window.partitionBy("asset_id")

    def compute_deviation(metric: str) -> Column:
        is_scorable = lit(metric in REPORTING_METRIC_DIRECTIONS) | (
            col("readings") >= MIN_DAY_READINGS
        )
        log_value = when(is_scorable, log1p(metric))
        has_baseline = count(log_value).over(asset_window) >= MIN_DAYS
        return when(has_baseline, log_value - median(log_value).over(asset_window))

    metrics = [*ANOMALY_METRICS, *REPORTING_METRIC_DIRECTIONS]
    deviations = materialize(
        days.withColumns(
            {f"off_{metric}": compute_deviation(metric) for metric in metrics}
        )
    )
    fleet_mad = deviations.agg(
        *(
            percentile_approx(F.abs(f"off_{metric}"), 0.5).alias(metric)
            for metric in metrics
        )
    ).first()

    def score_metric(metric: str) -> Column:
        abs_deviation = F.abs(f"off_{metric}")
        mad = greatest(
            median(abs_deviation).over(asset_window), lit(fleet_mad[metric] or 0.0)
        )
        min_stddev = _MIN_READINGS_STDDEV if metric == "readings" else _MIN_STDDEV
        score = abs_deviation / greatest(mad * _MAD_TO_STDDEV, lit(min_stddev))
        if metric in REPORTING_METRIC_DIRECTIONS:
            score = when(
                col(f"off_{metric}") * REPORTING_METRIC_DIRECTIONS[metric] > 0, score
            ).otherwise(0.0)
        score_struct = struct(score.alias("score"), lit(metric).alias("main_sign"))
        return when(abs_deviation.isNotNull(), score_struct)

    return (
        deviations.withColumn("strongest", greatest(*map(score_metric, metrics)))
        .select(*days.columns, "strongest.*")
        .withColumn("is_abnormal", (col("score") > ABNORMAL_SCORE).eqNullSafe(True))
    )


def abnormal_asset_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily baseline and flag the days that deviate from it."""
    return score_days(compute_daily_metrics(load_history(spark, data_dir)))
