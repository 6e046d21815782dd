"""Find a relief asset for each traffic alert: the nearest other asset with a recent delivery.

Joining every alert to every delivery nearby in space and time is quadratic in fleet density, so
the search runs in two steps, each with bounded work per alert.

1. Find the nearest position. Time is split into buckets the length of the look-back window. An
   alert's window covers two *periods*: the start of its own bucket and the end of the previous one.
   Two candidate deliveries (*witnesses*) are enough to tell whether a position or grid cube has an
   eligible delivery in a period: the one eligible for the longest, and the best one from another
   asset. Alerts are joined only to these candidates, and dense cubes are repeatedly subdivided.
2. Find the asset. At that position, a running maximum gives the latest delivery by another asset.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    least,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from haulscope.functions.clock import MINUTE, floor_time
from haulscope.functions.geo import arc_to_chord_km, is_fix
from haulscope.functions.rules import DELIVERED, is_critical
from haulscope.operators import cubes
from haulscope.operators.cubes import (
    CUBE_COLUMNS,
    MARGIN_KM,
    SUBDIVISION_FACTOR,
    TICKS_PER_KM,
)
from haulscope.operators.ranking import top_n_per_group
from haulscope.operators.skew import Lookup, salted_join
from haulscope.operators.timeline import ASSET_HISTORY, Timeline
from haulscope.plans.readings import load_history, filter_with_asset_and_time
from haulscope.session import materialize

LOOK_BACK_SECONDS = 30 * MINUTE
MAX_DISTANCE_KM = 100.0

# Subdivide cubes until none exceeds this many candidates per period or the minimum edge is reached.
_MAX_SPARSE_CANDIDATES = 256
_SMALLEST_EDGE_KM = 2.0**-10

_CUBE_PERIOD_KEY = [*CUBE_COLUMNS, "period"]
_POSITION_COLUMNS = ["latitude", "longitude"]
_READING_COLUMNS = ["reading_id", "asset_id", "event_time"]
_POSITION_TIMELINE = Timeline(
    key=tuple(_POSITION_COLUMNS), order=("event_time", "is_alert", "turn")
)


def find_relief(
    readings: DataFrame, few_witnesses: int = _MAX_SPARSE_CANDIDATES
) -> DataFrame:
    """Match each alert with a GPS fix to the nearest recent delivery, breaking ties by recency."""
    states = filter_with_asset_and_time(readings).withColumn("critical", is_critical())
    is_new_alert = col("critical") & ~col("previous_critical").eqNullSafe(True)
    events = materialize(
        ASSET_HISTORY.with_previous(states, "critical")
        .filter(is_fix() & (is_new_alert | (col("shipment_status") == DELIVERED)))
        .select(*_READING_COLUMNS, *_POSITION_COLUMNS, "critical")
    )
    alerts = cubes.with_point(events.filter("critical"), "alert")
    alerts = alerts.select(*_READING_COLUMNS, *cubes.point_columns("alert"))
    deliveries = events.filter("NOT critical").drop("critical")
    delivery_periods = _explode_periods(deliveries, _delivery_periods()).select(
        *_POSITION_COLUMNS, "period", "usable_from", col("asset_id").alias("witness")
    )
    candidates = materialize(
        _select_candidate_deliveries(delivery_periods, _POSITION_COLUMNS)
    )

    matches = _find_latest_delivery(
        _find_nearest_positions(alerts, candidates, few_witnesses), deliveries
    )
    return alerts.select("reading_id", "asset_id").join(matches, "reading_id", "left")


def nearest_relief_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each traffic alert, find the nearest other asset with a recent delivery."""
    return find_relief(load_history(spark, data_dir))


def _explode_periods(df: DataFrame, periods: list[Column]) -> DataFrame:
    return df.select("*", inline(array(*periods)))


def _delivery_periods() -> list[Column]:
    """Return the two periods in which a delivery is eligible.

    A delivery matches later alerts in its own time bucket, and alerts in the next until it expires.
    The second case negates the timestamps so that both use the predicate ``usable_from <= moment``.
    """
    bucket_start = unix_seconds(floor_time("event_time", LOOK_BACK_SECONDS))
    event_micros = unix_micros("event_time")
    expiry = event_micros + LOOK_BACK_SECONDS * 1_000_000
    return [
        struct(bucket_start.alias("period"), event_micros.alias("usable_from")),
        struct(
            (bucket_start + LOOK_BACK_SECONDS - 1).alias("period"),
            (-expiry).alias("usable_from"),
        ),
    ]


def _alert_periods() -> list[Column]:
    bucket_start = unix_seconds(floor_time("event_time", LOOK_BACK_SECONDS))
    event_micros = unix_micros("event_time")
    return [
        struct(bucket_start.alias("period"), event_micros.alias("moment")),
        struct((bucket_start - 1).alias("period"), (-event_micros).alias("moment")),
    ]


def _select_candidate_deliveries(
    deliveries: DataFrame, area_columns: list[str]
) -> DataFrame:
    """Keep the first two deliveries by ``usable_from`` from distinct assets per area and period."""
    value_columns = [
        name for name in ("usable_from", *_POSITION_COLUMNS) if name not in area_columns
    ]
    per_asset = (
        deliveries.groupBy(*area_columns, "period", "witness")
        .agg(F.min(struct(*value_columns)).alias("best"))
        .select(*area_columns, "period", "witness", "best.*")
    )
    candidates = top_n_per_group(
        per_asset, ["usable_from", "witness"], 2, within=[*area_columns, "period"]
    )
    return candidates.drop("position")


def _assign_cubes(candidates: DataFrame, edge_km: float) -> DataFrame:
    return cubes.with_cube(cubes.with_point(candidates, "spot"), "spot", edge_km)


def _join_candidates(
    alert_cubes: DataFrame, candidates: DataFrame, edge_km: float
) -> DataFrame:
    """Join alerts to eligible candidates on cube and period, adding the distance as ``ticks``."""
    return (
        salted_join(alert_cubes, _assign_cubes(candidates, edge_km), _CUBE_PERIOD_KEY)
        .filter("usable_from <= moment AND witness != asset_id")
        .withColumn("ticks", cubes.ticks_between("alert", "spot"))
    )


def _with_min_distance(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "least", F.min("ticks").over(Window.partitionBy("reading_id"))
    )


def _find_nearest_positions(
    alerts: DataFrame, candidates: DataFrame, few_witnesses: int
) -> DataFrame:
    """Return each alert's nearest eligible delivery positions, with the distance as ``ticks``.

    Sparse cubes are joined directly. Only dense cubes are subdivided for the next iteration.
    """
    radius_km = arc_to_chord_km(MAX_DISTANCE_KM)
    edge_km = cubes.edge_covering(2 * radius_km)
    alert_cubes = cubes.cubes_within(
        _explode_periods(alerts, _alert_periods()), "alert", radius_km, edge_km
    )
    pair_dfs = []
    while edge_km > _SMALLEST_EDGE_KM:
        indexed = _assign_cubes(candidates, edge_km)
        dense_cubes = (
            indexed.groupBy(_CUBE_PERIOD_KEY)
            .count()
            .filter(col("count") > few_witnesses)
        )
        if dense_cubes.isEmpty():
            break
        dense_lookup = Lookup(dense_cubes, _CUBE_PERIOD_KEY)
        sparse = dense_lookup.attach(indexed, "anti").select(candidates.columns)
        dense = dense_lookup.attach(indexed, "semi").select(candidates.columns)
        pair_dfs.append(_join_candidates(alert_cubes, sparse, edge_km))

        candidates = materialize(dense)
        next_edge_km = edge_km / SUBDIVISION_FACTOR
        bound_km = least(col("least") / TICKS_PER_KM, lit(radius_km)) + MARGIN_KM
        pairs = _with_min_distance(
            _join_candidates(
                alert_cubes,
                _select_candidate_deliveries(
                    _assign_cubes(candidates, next_edge_km), CUBE_COLUMNS
                ),
                edge_km,
            )
        )
        alert_cubes = materialize(
            cubes.with_cube(pairs, "spot", next_edge_km)
            .filter(cubes.distance_to_cube_km("alert") <= bound_km)
            .select(alert_cubes.columns)
            .distinct()
        )
        edge_km = next_edge_km

    pair_dfs.append(_join_candidates(alert_cubes, candidates, edge_km))
    pairs = reduce(
        DataFrame.union,
        (df.select(*_READING_COLUMNS, *_POSITION_COLUMNS, "ticks") for df in pair_dfs),
    )
    within_radius = pairs.filter(col("ticks") <= round(radius_km * TICKS_PER_KM))
    return _with_min_distance(within_radius).filter("ticks = least")


def _find_latest_delivery(
    nearest_positions: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """For each alert, return the latest delivery by another asset at one of its nearest positions.

    If the latest delivery before an alert is from the same asset, fall back to the one preceding
    that asset's run of consecutive deliveries at the position.
    """
    # Invert reading_id so that, on equal timestamps, the lowest ID sorts last and counts as latest.
    delivery = struct("event_time", "turn", "reading_id", "asset_id")
    delivery_events = deliveries.selectExpr(
        "*", "false AS is_alert", "~reading_id AS turn"
    )
    lagged = _POSITION_TIMELINE.with_previous(
        delivery_events.withColumn("delivery", delivery), "delivery"
    )
    previous = col("previous_delivery")
    previous_by_other_asset = when(previous["asset_id"] != col("asset_id"), previous)
    alert_events = nearest_positions.selectExpr(
        *deliveries.columns, "ticks", "true AS is_alert", "reading_id AS turn"
    )
    timeline = _POSITION_TIMELINE.with_running(
        materialize(lagged.unionByName(alert_events, allowMissingColumns=True)),
        maxima={"last": col("delivery"), "last_to_give_way": previous_by_other_asset},
    )

    is_same_asset = col("last.asset_id") == col("asset_id")
    relief = when(is_same_asset, col("last_to_give_way")).otherwise(col("last"))
    return (
        timeline.filter("is_alert")
        .groupBy("reading_id")
        .agg(F.max(relief).alias("relief"), F.min("ticks").alias("ticks"))
        .select(
            "reading_id",
            col("relief.reading_id").alias("relief_reading_id"),
            col("relief.asset_id").alias("relief_asset_id"),
            cubes.ticks_to_km(col("ticks")).alias("distance_km"),
        )
    )
