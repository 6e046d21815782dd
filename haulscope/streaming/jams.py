"""Warn in-transit assets near a location where another asset recently got stuck.

Each jam is indexed by every 3D grid cell within its radius and every minute it is active. A GPS fix
joins only the jams in its own cell and minute, and the nearest is selected before any shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    sequence,
    struct,
    unix_seconds,
)

from haulscope.functions.clock import MINUTE, add_seconds
from haulscope.functions.geo import arc_to_chord_km, is_fix
from haulscope.functions.rules import STATUS_COLUMNS, is_in_transit
from haulscope.operators import cubes
from haulscope.operators.cubes import CUBE_COLUMNS, TICKS_PER_KM
from haulscope.operators.skew import Lookup
from haulscope.operators.timeline import ASSET_ARRIVALS
from haulscope.session import cached, run_concurrently
from haulscope.streaming.alerts import track_state_changes
from haulscope.streaming.job import CATCH_UP_FEED, Feed, StreamJob
from haulscope.streaming.settling import latest_arrival_time

WARNING_RADIUS_KM = 25.0
JAM_TTL_SECONDS = 30 * MINUTE

_JAM_SCHEMA = (
    "msg_offset bigint, asset_id string, arrived_at timestamp, latitude double, longitude double, "
    "critical boolean"
)
_WARNING_SCHEMA = "msg_offset bigint, asset_id string, jam_offset bigint, jam_asset_id string, distance_km double"


def update_jams(active_jams: DataFrame, changes: DataFrame) -> DataFrame:
    """Return existing and new alerts with a valid fix. ``next_arrived_at`` is when each cleared."""
    all_changes = active_jams.unionByName(changes.select(active_jams.columns))
    return ASSET_ARRIVALS.with_next(all_changes, "arrived_at").filter(
        col("critical") & is_fix()
    )


def find_jam_warnings(fixes: DataFrame, jams: DataFrame) -> DataFrame:
    """Match each GPS fix to the nearest jam of another asset that is active when the fix arrives."""
    chord_km = arc_to_chord_km(WARNING_RADIUS_KM)
    cube_edge = cubes.edge_covering(2 * chord_km)
    last_minute = _epoch_minute(least("next_arrived_at", _jam_expiry()))
    jam_index = cubes.cubes_within(
        cubes.with_point(jams, "jam"), "jam", chord_km, cube_edge
    ).select(
        *CUBE_COLUMNS,
        *cubes.point_columns("jam"),
        explode(sequence(_epoch_minute(col("arrived_at")), last_minute)).alias(
            "minute"
        ),
        col("msg_offset").alias("jam_offset"),
        col("asset_id").alias("jam_asset_id"),
        col("arrived_at").alias("raised_at"),
        col("next_arrived_at").alias("cleared_at"),
        _jam_expiry().alias("expires_at"),
    )
    indexed_fixes = cubes.with_cube(cubes.with_point(fixes, "fix"), "fix", cube_edge)
    nearest_jam = F.max(
        struct((-col("ticks")).alias("nearness"), "jam_offset", "jam_asset_id")
    )
    return (
        Lookup(jam_index, [*CUBE_COLUMNS, "minute"])
        .attach(
            indexed_fixes.withColumn("minute", _epoch_minute(col("arrived_at"))),
            "inner",
            ["msg_offset"],
        )
        .filter(
            "asset_id != jam_asset_id AND raised_at < arrived_at AND arrived_at <= expires_at"
        )
        .filter("cleared_at IS NULL OR arrived_at < cleared_at")
        .withColumn("ticks", cubes.ticks_between("fix", "jam"))
        .filter(col("ticks") <= round(chord_km * TICKS_PER_KM))
        .groupBy("msg_offset", "asset_id")
        .agg(nearest_jam.alias("jam"))
        .select("msg_offset", "asset_id", "jam.*")
        .withColumn("distance_km", cubes.ticks_to_km(-col("nearness")))
    )


def jam_nearby_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Warn in-transit assets within 25 km of where another asset recently got stuck."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        warnings = job.table("jam_warnings", _WARNING_SCHEMA)
        active_jams = job.snapshot("state/active_jams", _JAM_SCHEMA)

        def process_batch(
            records: DataFrame, changes: DataFrame, batch_id: int
        ) -> None:
            moving_fixes = records.filter(
                col("in_transit") & ~col("critical") & is_fix()
            )
            has_ended = col("next_arrived_at").isNotNull() | (
                latest_arrival_time(records) > _jam_expiry()
            )
            with cached(
                update_jams(active_jams.read(before=batch_id), changes)
            ) as jams:
                run_concurrently(
                    spark,
                    lambda: warnings.write(
                        find_jam_warnings(moving_fixes, jams), batch_id
                    ),
                    lambda: active_jams.write(
                        jams.filter(~has_ended.eqNullSafe(True)), batch_id
                    ),
                )

        records = job.records("latitude", "longitude", *STATUS_COLUMNS)
        track_state_changes(
            job, records.withColumn("in_transit", is_in_transit()), process_batch
        )
    return warnings.read()


def _jam_expiry() -> Column:
    return add_seconds("arrived_at", JAM_TTL_SECONDS)


def _epoch_minute(timestamp: Column) -> Column:
    return floor(unix_seconds(timestamp) / MINUTE)
