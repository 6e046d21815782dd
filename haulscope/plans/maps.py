"""Spatial aggregations: heatmaps, congestion zones, active assets, docks and gazetteer gaps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    floor,
    lead,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from haulscope.functions.clock import utc_day
from haulscope.functions.geo import is_fix, is_valid_position, map_cell
from haulscope.functions.labels import UNNAMED
from haulscope.functions.numbers import safe_divide
from haulscope.functions.rules import is_critical, is_heavy, is_in_transit
from haulscope.operators.gazetteer import Gazetteer
from haulscope.operators.graph import connected_components
from haulscope.operators.skew import Lookup
from haulscope.plans.readings import load_gazetteer, load_history, filter_valid_fixes
from haulscope.session import materialize, materialize_with_metric

CELL_KEY = ["cell_y", "cell_x"]
ZOOM_LEVELS = (1, 4, 16)

# A 1/16-degree cell is congested if both the count and the share of its in-transit fixes that
# report heavy traffic reach these thresholds.
ZONE_CELLS_PER_DEGREE = 16
MIN_HEAVY_READINGS = 2
MIN_HEAVY_SHARE = 0.25

TRAILING_DAYS = 7

# At this resolution, a place at the centre of a cell is within 25 km of every point in the cell.
GAP_CELLS_PER_DEGREE = 4

FREQUENT_SHARE = 0.001
_POSITION_BUCKETS = 2**14

_ZONE_COLUMNS = 360 * ZONE_CELLS_PER_DEGREE

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def build_heatmap(readings: DataFrame) -> DataFrame:
    """Return total and critical counts and mean wait per cell, rolled up from the finest zoom."""
    max_zoom = max(ZOOM_LEVELS)
    finest_cells = (
        readings.filter(is_fix())
        .groupBy(*map_cell(max_zoom))
        .agg(
            count("*").alias("readings"),
            count_if(is_critical()).alias("critical_readings"),
            F.sum("waiting_time").alias("total_wait"),
            count("waiting_time").alias("waits"),
        )
    )
    zoom = col("cells_per_degree")
    return (
        finest_cells.withColumn("cells_per_degree", explode(lit(list(ZOOM_LEVELS))))
        .groupBy(
            zoom,
            *(floor(col(c) * zoom / max_zoom).cast("int").alias(c) for c in CELL_KEY),
        )
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("critical_readings").alias("critical_readings"),
            safe_divide(F.sum("total_wait"), F.sum("waits")).alias("avg_waiting_time"),
        )
    )


def find_congested_cells(readings: DataFrame) -> DataFrame:
    """Return the cells where in-transit shipments frequently report heavy traffic."""
    heavy_count = col("heavy_readings")
    return (
        readings.filter(is_fix() & is_in_transit())
        .groupBy(*map_cell(ZONE_CELLS_PER_DEGREE))
        .agg(count_if(is_heavy()).alias("heavy_readings"), count("*").alias("readings"))
        .filter(
            (heavy_count >= MIN_HEAVY_READINGS)
            & (heavy_count >= col("readings") * MIN_HEAVY_SHARE)
        )
        .drop("readings")
    )


def group_cells_into_zones(cells: DataFrame) -> DataFrame:
    """Group adjacent cells into zones keyed by their first cell, wrapping at the antimeridian."""
    y, x = map(col, CELL_KEY)
    nodes = materialize(cells.withColumn("node", _cell_number(y, x)))
    neighbours = array(
        *(_cell_number(y + dy, x + dx) for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS)
    )
    edges = nodes.select(
        col("node").alias("source"), explode(neighbours).alias("target")
    ).join(nodes.select(col("node").alias("target")), "target", "semi")

    components = connected_components(edges)
    zone_sizes = components.groupBy("component").agg(
        (count("*") + 1).alias("zone_cells")
    )
    grid_column = pmod("component", lit(_ZONE_COLUMNS))
    labelled = nodes.join(components, "node", "left")
    return (
        Lookup(zone_sizes, ["component"])
        .attach(
            labelled.withColumn("component", coalesce("component", "node")),
            "left",
            ["node"],
        )
        .select(
            *cells.columns,
            floor(col("component") / _ZONE_COLUMNS).cast("int").alias("zone_y"),
            (grid_column - _ZONE_COLUMNS // 2).cast("int").alias("zone_x"),
            coalesce("zone_cells", lit(1)).alias("zone_cells"),
        )
    )


def count_active_assets(readings: DataFrame) -> DataFrame:
    """Return exact distinct asset counts per one-degree cell, by day and by trailing week.

    Each daily visit is carried forward until it leaves the trailing window or the asset revisits
    the cell, so an asset is counted once in every window it appears in.
    """
    visits = (
        filter_valid_fixes(readings)
        .groupBy(utc_day("event_time").alias("day"), *map_cell(1), "asset_id")
        .count()
    )
    # Each (cell, asset) window partition has at most one row per day.
    next_visit = lead("day").over(
        Window.partitionBy(*CELL_KEY, "asset_id").orderBy("day")
    )
    is_visit_day = col("age") == 0
    return (
        visits.withColumn(
            "days", least(date_diff(next_visit, "day"), lit(TRAILING_DAYS))
        )
        .withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("day", "age").alias("day"), *CELL_KEY)
        .agg(
            F.sum(when(is_visit_day, col("count"))).alias("readings"),
            count_if(is_visit_day).alias("assets_day"),
            count("*").alias("assets_7d"),
        )
        .filter(col("readings").isNotNull())
    )


def find_frequent_positions(
    readings: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return coordinates that account for at least ``min_share`` of readings with a valid position.

    Uses the two-pass PCY algorithm (Park, Chen and Yu, 1995). The first pass counts readings per
    hash bucket. A frequent position implies a frequent bucket, so the second pass counts only
    those buckets' positions and avoids shuffling most of the long tail. The counts are exact.
    """
    position_cols = ["latitude", "longitude"]
    bucket = pmod(xxhash64(*position_cols), lit(_POSITION_BUCKETS)).alias("bucket")
    valid = readings.filter(is_valid_position()).select(*position_cols, bucket)
    bucket_counts, total = materialize_with_metric(
        valid.groupBy("bucket").count(), F.sum("count")
    )
    is_frequent = col("count") / lit(total) >= min_share
    # Safe to broadcast: at most 1 / min_share buckets are frequent.
    return (
        valid.join(broadcast(bucket_counts.filter(is_frequent)), "bucket", "semi")
        .groupBy(position_cols)
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "estimated_readings")
        .withColumn("total", lit(total).cast("bigint"))
    )


def find_gazetteer_gaps(readings: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return the cells with fixes that have no place in range or whose nearest place is unnamed."""
    fixes = readings.filter(is_fix()).select("reading_id", "latitude", "longitude")
    return (
        gazetteer.label(fixes)
        .groupBy(*map_cell(GAP_CELLS_PER_DEGREE))
        .agg(
            count("*").alias("readings"),
            count_if(col("place_id").isNull()).alias("without_place"),
            count_if(col("city") == UNNAMED).alias("without_name"),
        )
        .filter("without_place + without_name > 0")
    )


def gazetteer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gazetteer coverage gaps where the fleet drives, so missing places can be added."""
    return find_gazetteer_gaps(
        load_history(spark, data_dir), load_gazetteer(spark, data_dir)
    )


def wait_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate waiting time and congestion on map grids at three zoom levels."""
    return build_heatmap(load_history(spark, data_dir))


def congestion_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent congested cells into zones to show the full extent of each bottleneck."""
    return group_cells_into_zones(find_congested_cells(load_history(spark, data_dir)))


def approx_active_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct assets in each map cell per day and per trailing week."""
    return count_active_assets(load_history(spark, data_dir))


def approx_frequent_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent exact coordinates, such as docks, to prioritize for geocoding."""
    return find_frequent_positions(load_history(spark, data_dir))


def _cell_number(y: Column, x: Column) -> Column:
    """Return the row-major cell index, which orders cells by cell_y, then cell_x."""
    return y.cast("bigint") * _ZONE_COLUMNS + pmod(
        x + _ZONE_COLUMNS // 2, lit(_ZONE_COLUMNS)
    )
