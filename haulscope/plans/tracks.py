"""Asset track analysis: distance driven, position spikes and place visits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_diff,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from haulscope.functions.clock import (
    DAY,
    HOUR,
    floor_time,
    seconds_between,
    add_seconds,
    utc_day,
)
from haulscope.functions.geo import great_circle_km
from haulscope.functions.numbers import safe_divide
from haulscope.functions.rules import MAX_GAP_SECONDS, is_heavy
from haulscope.operators.gazetteer import Gazetteer
from haulscope.operators.timeline import ASSET_HISTORY, Timeline
from haulscope.plans.readings import load_gazetteer, load_history, filter_valid_fixes
from haulscope.session import materialize

# Upper bounds on plausible vehicle speed and position error.
MAX_SPEED_KMH = 150.0
POSITION_ERROR_KM = 1.0

_FIX_COLUMNS = ("reading_id", "event_time", "latitude", "longitude")

# Arrivals sort before departures with the same timestamp.
_OCCUPANCY_TIMELINE = Timeline(
    key=("place_id", "day"), order=("moment", "leaves", "reading_id")
)


def exceeds_max_speed(km: Column, start_col: str, end_col: str) -> Column:
    """Return true if the implied speed exceeds the maximum, allowing for position error."""
    return (
        km
        > POSITION_ERROR_KM + MAX_SPEED_KMH * seconds_between(start_col, end_col) / HOUR
    )


def find_hops(readings: DataFrame) -> DataFrame:
    """Pair consecutive fixes, adding the ``previous_`` columns, ``km`` and ``impossible``."""
    fixes = filter_valid_fixes(readings).select(
        "asset_id", *_FIX_COLUMNS, is_heavy().alias("heavy")
    )
    km = great_circle_km(
        "previous_latitude", "previous_longitude", "latitude", "longitude"
    )
    return (
        ASSET_HISTORY.with_previous(fixes, *_FIX_COLUMNS, "heavy")
        .filter(col("previous_reading_id").isNotNull())
        .withColumn("km", km)
        .withColumn(
            "impossible",
            exceeds_max_speed(col("km"), "previous_event_time", "event_time"),
        )
    )


def compute_daily_distance(readings: DataFrame) -> DataFrame:
    """Sum total and heavy-traffic kilometres per asset and UTC day, excluding impossible hops."""
    valid_km = when(col("impossible"), 0.0).otherwise(col("km"))
    return (
        find_hops(readings)
        .groupBy("asset_id", utc_day("event_time").alias("day"))
        .agg(
            count("*").alias("hops"),
            count_if("impossible").alias("impossible_hops"),
            F.sum(valid_km).alias("distance_km"),
            F.sum(when(col("previous_heavy"), valid_km).otherwise(0.0)).alias(
                "heavy_km"
            ),
        )
    )


def find_spikes(readings: DataFrame) -> DataFrame:
    """Find fixes with impossible hops in and out, where the direct hop past them is plausible.

    Impossible hops are rare, so each is exploded into one row per endpoint, and only fixes shared
    by two such hops are checked.
    """
    previous_fix = struct(
        *(col(f"previous_{name}").alias(name) for name in _FIX_COLUMNS)
    )
    current_fix = struct(*_FIX_COLUMNS)
    endpoints = array(
        struct(
            current_fix.alias("fix"),
            previous_fix.alias("other"),
            lit(True).alias("arriving"),
        ),
        struct(
            previous_fix.alias("fix"),
            current_fix.alias("other"),
            lit(False).alias("arriving"),
        ),
    )
    is_inbound = col("arriving")
    hop = struct("other.*", "km")
    direct_km = great_circle_km(
        "back.latitude", "back.longitude", "ahead.latitude", "ahead.longitude"
    )
    return (
        find_hops(readings)
        .filter("impossible")
        .select("asset_id", "km", inline(endpoints))
        .groupBy("fix.reading_id", "asset_id", "fix.event_time")
        .agg(
            F.max(when(is_inbound, hop)).alias("back"),
            F.max(when(~is_inbound, hop)).alias("ahead"),
        )
        .filter(~exceeds_max_speed(direct_km, "back.event_time", "ahead.event_time"))
        .select(
            "reading_id",
            "asset_id",
            "event_time",
            col("back.km").alias("km_from_previous"),
            col("ahead.km").alias("km_to_next"),
        )
    )


def find_visits(readings: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Sessionize each asset's fixes into one row per continuous visit to a place."""
    fixes = filter_valid_fixes(readings).select(
        "asset_id", *_FIX_COLUMNS, "waiting_time"
    )
    runs = ASSET_HISTORY.runs(
        gazetteer.nearest(fixes),
        same="place_id",
        max_gap_seconds=MAX_GAP_SECONDS,
        first=["reading_id", "event_time"],
        last=["event_time"],
        sums={
            "total_wait": col("waiting_time"),
            "waits": col("waiting_time").isNotNull().cast("int"),
        },
    )
    return runs.select(
        col("first_reading_id").alias("reading_id"),
        "asset_id",
        "place_id",
        col("first_event_time").alias("entered_at"),
        col("last_event_time").alias("left_at"),
        seconds_between("first_event_time", "last_event_time").alias("dwell_seconds"),
        "readings",
        safe_divide("total_wait", "waits").alias("avg_waiting_time"),
    )


def compute_peak_occupancy(visits: DataFrame) -> DataFrame:
    """Count arrivals and peak concurrent visits for each place and UTC day with a visit.

    A visit that spans midnight is split by day and counts as an arrival only on the first day.
    Concurrency is a running sum over entry and exit events, which avoids a self-join.
    """
    nights = date_diff(utc_day("left_at"), utc_day("entered_at")).cast("bigint")
    day_start = add_seconds(floor_time("entered_at", DAY), col("night") * DAY)
    daily_visits = materialize(
        visits.withColumn("night", explode(sequence(lit(0), nights))).select(
            "place_id",
            "reading_id",
            "night",
            utc_day(day_start).alias("day"),
            greatest("entered_at", day_start).alias("entered_at"),
            "left_at",
        )
    )
    events = daily_visits.selectExpr(
        "*", "stack(2, entered_at, false, left_at, true) AS (moment, leaves)"
    )
    return (
        _OCCUPANCY_TIMELINE.with_running(
            events, sums={"present": expr("if(leaves, -1, 1)")}
        )
        .filter("NOT leaves")
        .groupBy("place_id", "day")
        .agg(
            expr("count_if(night = 0) AS arrivals"),
            F.max("present").alias("peak_visits"),
        )
    )


def asset_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily distance, in total and in heavy traffic."""
    return compute_daily_distance(load_history(spark, data_dir))


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-reading position outliers in each asset's track."""
    return find_spikes(load_history(spark, data_dir))


def place_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each asset's place visits with their dwell time and mean waiting time."""
    return find_visits(load_history(spark, data_dir), load_gazetteer(spark, data_dir))


def place_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent assets per place and day, to size docks and yards."""
    return compute_peak_occupancy(place_visits(spark, data_dir))
