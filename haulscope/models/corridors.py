"""Cluster trips into route corridors and detect trips that deviate from them.

A trip's shape is its lateral offset from the straight line between its endpoints, measured in a
few sections along that line. Trips between the same two map cells, in either direction, share a
*route*. Binning a shape's offsets assigns it to a cell in a grid with one dimension per section.
Cells around a grid corner with a high density of the route's trips are linked, and each connected
component is a corridor. Different roads between the same endpoints therefore form separate
corridors even if they cross, and no pairwise comparison of trips is needed.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from haulscope.functions.geo import great_circle_km, map_cell, to_point
from haulscope.functions.numbers import safe_divide
from haulscope.functions.rules import is_in_transit
from haulscope.operators.graph import connected_components
from haulscope.operators.skew import Lookup
from haulscope.operators.timeline import ASSET_HISTORY
from haulscope.plans.readings import load_history
from haulscope.plans.tracks import exceeds_max_speed
from haulscope.plans.trips import filter_fixes_with_status
from haulscope.session import resolve_job_dir, materialize
from haulscope.sources.tables import replace_table

END_CELLS_PER_DEGREE = 8
SECTIONS = 5
BAND_KM = 4.0

# A corner is dense if its adjacent cells hold this many trips and this share of the route's trips.
MIN_CORRIDOR_TRIPS = 2
MIN_CORRIDOR_SHARE = 0.1

# A trip is off-corridor if it exceeds this distance from the centre line in any section.
OFF_CORRIDOR_KM = 5.0

_ROUTE_KEY = ["from_y", "from_x", "to_y", "to_x"]
_TRIP_COLUMNS = ["trip_id", "asset_id", "departed_at"]
_FIX_COLUMNS = ("event_time", "reading_id", "latitude", "longitude")

Point = tuple[Column, Column, Column]


def trip_shapes(readings: DataFrame) -> DataFrame:
    """Return one row per trip with its route and ``offsets``, the lateral offset (km) per section.

    The history is scanned and sorted once. A trip that ends in its origin cell uses its farthest
    GPS fix as the endpoint. If that fix is also in the origin cell, ``offsets`` is null.
    """
    fixes = filter_fixes_with_status(readings).select(
        "asset_id", *_FIX_COLUMNS, is_in_transit().alias("on_road")
    )
    fix = struct(*_FIX_COLUMNS)
    on_road = col("on_road")
    latest_fixes = {"origin": when(~on_road, fix), "last_on_road": when(on_road, fix)}
    enriched = materialize(
        ASSET_HISTORY.with_running(materialize(fixes), maxima=latest_fixes)
    )

    road_fixes = enriched.filter(on_road).withColumn(
        "trip_id", col("origin.reading_id")
    )
    arrivals = (
        enriched.filter(~on_road)
        .groupBy("last_on_road")
        .agg(F.min(fix).alias("destination"))
    )
    fix_by_distance = struct(
        _distance_km_to("origin").alias("km"), "latitude", "longitude"
    )
    trips = (
        road_fixes.groupBy("trip_id", "asset_id", "origin")
        .agg(
            F.max(fix).alias("last_on_road"),
            F.max(when(_is_reachable_from_origin(), fix_by_distance)).alias("farthest"),
        )
        .join(arrivals, "last_on_road")
    )
    trip_fixes = Lookup(_with_route(trips), ["trip_id"]).attach(
        road_fixes, "inner", ["reading_id"]
    )

    # GPS outliers either fail the speed check against the endpoints or are damped by the median.
    is_plausible = _is_reachable_from_origin() & ~exceeds_max_speed(
        _distance_km_to("destination"), "event_time", "destination.event_time"
    )
    position = to_point("latitude", "longitude")
    progress = 0.5 + _dot(position, _point_from_array("along"))
    section = least(greatest(floor(progress * SECTIONS), lit(0)), lit(SECTIONS - 1))
    lateral_offset = when(is_plausible, _dot(position, _point_from_array("across")))
    trip_fixes = trip_fixes.withColumns({"section": section, "aside": lateral_offset})
    section_offsets = (when(col("section") == n, col("aside")) for n in range(SECTIONS))
    shapes = trip_fixes.groupBy(*_TRIP_COLUMNS, *_ROUTE_KEY).agg(
        array(*map(_median, section_offsets)).alias("offsets")
    )
    return shapes.withColumn("offsets", _fill_missing_offsets(col("offsets")))


def find_corridors(shapes: DataFrame) -> DataFrame:
    """Return each corridor's route, ID and ``centre_line`` (the median offset per section)."""
    bands = transform("offsets", lambda km: floor(km / BAND_KM))
    binned = shapes.dropna(subset="offsets").withColumn(
        "cell", concat(array(*_ROUTE_KEY), bands)
    )
    cell_counts = materialize(binned.groupBy(*_ROUTE_KEY, "cell").count())

    corner_deltas = [
        [0] * len(_ROUTE_KEY) + list(delta)
        for delta in product((0, 1), repeat=SECTIONS)
    ]
    corners = (
        cell_counts.withColumn("step", explode(lit(corner_deltas)))
        .groupBy(
            *_ROUTE_KEY, zip_with("cell", "step", lambda coord, delta: coord + delta)
        )
        .agg(F.sum("count").alias("trips"), collect_list("cell").alias("around"))
    )
    min_trips = greatest(F.sum("count") * MIN_CORRIDOR_SHARE, lit(MIN_CORRIDOR_TRIPS))
    edges = materialize(
        Lookup(
            cell_counts.groupBy(_ROUTE_KEY).agg(min_trips.alias("needed")), _ROUTE_KEY
        )
        .attach(corners, "inner")
        .filter("trips >= needed")
        .select(array_min("around").alias("target"), explode("around").alias("source"))
        .distinct()
    )
    cell_to_corridor = (
        edges.selectExpr("source AS node", "source AS component")
        .union(connected_components(edges))
        .groupBy(col("node").alias("cell"))
        .agg(
            array_join(F.min("component").cast("array<string>"), ":").alias(
                "corridor_id"
            )
        )
    )
    centre_line = array(*(_median(get("offsets", n)) for n in range(SECTIONS)))
    return (
        Lookup(cell_to_corridor, ["cell"])
        .attach(binned, "inner", ["trip_id"])
        .groupBy("corridor_id", *_ROUTE_KEY)
        .agg(centre_line.alias("centre_line"))
    )


def assign_corridors(shapes: DataFrame, corridors: DataFrame) -> DataFrame:
    """Assign each trip to the corridor on its route with the smallest deviation, if any."""
    # Each corridor holds a minimum share of its route's trips, so the collected list stays small.
    candidates = collect_list(struct("corridor_id", "centre_line")).alias("choices")

    def score_candidate(candidate: Column) -> Column:
        deviations = zip_with(
            "offsets",
            candidate["centre_line"],
            lambda offset, centre: F.abs(offset - centre),
        )
        corridor_id = candidate["corridor_id"].alias("corridor_id")
        return struct(array_max(deviations).alias("deviation_km"), corridor_id)

    nearest = when(
        col("offsets").isNotNull(), array_min(transform("choices", score_candidate))
    )
    return (
        Lookup(corridors.groupBy(_ROUTE_KEY).agg(candidates), _ROUTE_KEY)
        .attach(shapes, "left", ["trip_id"])
        .select(*_TRIP_COLUMNS, nearest.alias("nearest"))
        .select(*_TRIP_COLUMNS, "nearest.corridor_id", "nearest.deviation_km")
    )


def route_corridor_discovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster trips by shape, write the resulting corridors and flag off-corridor trips."""
    shapes = materialize(trip_shapes(load_history(spark, data_dir)))
    corridors = materialize(find_corridors(shapes))
    trips = assign_corridors(shapes, corridors)
    trip_counts = trips.groupBy("corridor_id").agg(count("*").alias("corridor_trips"))
    saved_corridors = replace_table(
        corridors.join(trip_counts, "corridor_id"),
        f"{resolve_job_dir(spark, out_dir)}/corridors",
    )
    return (
        Lookup(saved_corridors.select("corridor_id", "corridor_trips"), ["corridor_id"])
        .attach(trips, "left", ["trip_id"])
        .select(*_TRIP_COLUMNS, "corridor_id", "corridor_trips", "deviation_km")
        .withColumn(
            "leaves_corridor", (col("deviation_km") > OFF_CORRIDOR_KM).eqNullSafe(True)
        )
    )


def _distance_km_to(endpoint: str) -> Column:
    return great_circle_km(
        f"{endpoint}.latitude", f"{endpoint}.longitude", "latitude", "longitude"
    )


def _is_reachable_from_origin() -> Column:
    return ~exceeds_max_speed(
        _distance_km_to("origin"), "origin.event_time", "event_time"
    )


def _median(values: Column) -> Column:
    return percentile_approx(values, 0.5, 1000)


def _fill_missing_offsets(offsets: Column) -> Column:
    """Impute null offsets with their neighbours' mean, falling back to the nearest non-null one."""

    def impute_offset(n: int) -> Column:
        by_distance = sorted(range(SECTIONS), key=lambda other: abs(other - n))
        interpolated = (get(offsets, n - 1) + get(offsets, n + 1)) / 2
        return coalesce(
            get(offsets, n), interpolated, *(get(offsets, k) for k in by_distance)
        )

    return when(
        array_max(offsets).isNotNull(), array(*map(impute_offset, range(SECTIONS)))
    )


def _with_route(trips: DataFrame) -> DataFrame:
    """Return each trip's sorted endpoint cells and two axes for the line between their centres.

    A point's dot product with ``along`` ranges from -0.5 to 0.5 between the endpoints. Its dot
    product with ``across`` is the lateral offset in km.
    """
    origin, destination, farthest = (
        struct(*map_cell(END_CELLS_PER_DEGREE, f"{fix}.latitude", f"{fix}.longitude"))
        for fix in ("origin", "destination", "farthest")
    )
    is_round_trip = (origin == destination) & col("farthest").isNotNull()
    end_cell = when(is_round_trip, farthest).otherwise(destination)
    endpoints = trips.select(
        "trip_id",
        col("origin.event_time").alias("departed_at"),
        "destination",
        *(
            select_cell(origin, end_cell)[f"cell_{axis}"].alias(f"{endpoint}_{axis}")
            for endpoint, select_cell in (("from", least), ("to", greatest))
            for axis in "yx"
        ),
    )
    centres = endpoints.withColumns(
        {endpoint: _cell_centre(endpoint) for endpoint in ("from", "to")}
    )
    (ax, ay, az), (bx, by, bz) = _point_from_array("from"), _point_from_array("to")
    chord = (bx - ax, by - ay, bz - az)
    normal = (ay * bz - az * by, az * bx - ax * bz, ax * by - ay * bx)
    return centres.select(
        *endpoints.columns,
        array(*(safe_divide(coord, _dot(chord, chord)) for coord in chord)).alias(
            "along"
        ),
        array(
            *(safe_divide(coord, sqrt(_dot(normal, normal))) for coord in normal)
        ).alias("across"),
    )


def _cell_centre(endpoint: str) -> Column:
    latitude, longitude = (
        (col(f"{endpoint}_{axis}") + 0.5) / END_CELLS_PER_DEGREE for axis in "yx"
    )
    return array(*to_point(latitude, longitude))


def _point_from_array(column: str) -> Point:
    return get(column, 0), get(column, 1), get(column, 2)


def _dot(a: Point, b: Point) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]
