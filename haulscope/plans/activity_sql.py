"""DuckDB SQL equivalents of the queries in :mod:`haulscope.plans.activity`."""

from haulscope.functions.expressions_sql import (
    HISTORY_ORDER,
    HAS_ASSET_AND_TIME,
    seconds_between,
    window_start,
)

TIME_PER_STATUS_SQL = f"""
SELECT asset_id, shipment_status, sum(lasts) AS seconds,
       sum(lasts) / nullif(sum(sum(lasts)) OVER (PARTITION BY asset_id), 0) AS share,
       sum(lasts * asset_utilization) FILTER (isfinite(asset_utilization))
           / nullif(sum(lasts) FILTER (isfinite(asset_utilization)), 0) AS weighted_utilization
FROM (
    SELECT *, {seconds_between("event_time", f"lead(event_time) OVER ({HISTORY_ORDER})")} AS gap,
           if(gap <= 1800, gap, 0) AS lasts
    FROM telemetry WHERE {HAS_ASSET_AND_TIME}
)
GROUP BY asset_id, shipment_status"""

HOURLY_SNAPSHOTS_SQL = f"""
SELECT asset_id, snapshot_at, arg_max(reading_id, turn) AS reading_id,
       {seconds_between("max(event_time)", "snapshot_at")} AS age_seconds,
       arg_max(shipment_status, turn) AS shipment_status,
       arg_max(traffic_status, turn) AS traffic_status,
       arg_max(asset_utilization, turn) AS asset_utilization
FROM (
    SELECT *, row_number() OVER ({HISTORY_ORDER}) AS turn,
           to_timestamp({window_start("event_time", 3600)} + unnest([0, 3600, 7200])) AS snapshot_at
    FROM telemetry WHERE {HAS_ASSET_AND_TIME}
)
WHERE event_time <= snapshot_at AND {seconds_between("event_time", "snapshot_at")} < 7200
GROUP BY asset_id, snapshot_at"""

OUTAGES_SQL = f"""
SELECT reading_id, asset_id, latitude, longitude, event_time AS silent_since, heard_again_at,
       {seconds_between("event_time", "coalesce(heard_again_at, history_ends_at)")} AS silent_seconds
FROM (
    SELECT *, lead(event_time) OVER ({HISTORY_ORDER}) AS heard_again_at,
           max(event_time) OVER () AS history_ends_at
    FROM telemetry WHERE {HAS_ASSET_AND_TIME}
)
WHERE shipment_status = 'In Transit' AND silent_seconds > 1800"""
