"""DuckDB SQL equivalent of the query in :mod:`haulscope.streaming.jams`."""

from haulscope.functions.expressions_sql import (
    ARRIVAL_ORDER,
    IS_FIX,
    great_circle_km,
    seconds_between,
)
from haulscope.streaming.alerts_sql import RECORD_STATES_SQL, STATE_CHANGES_SQL

JAM_WARNINGS_SQL = f"""
WITH jams AS MATERIALIZED (
    SELECT *, lead(arrived_at) OVER ({ARRIVAL_ORDER}) AS cleared_at FROM ({STATE_CHANGES_SQL})
    QUALIFY critical AND {IS_FIX}
), fixes AS MATERIALIZED (
    FROM ({RECORD_STATES_SQL}) WHERE shipment_status = 'In Transit' AND NOT critical AND {IS_FIX}
)
SELECT fix.msg_offset, fix.asset_id, jam.msg_offset AS jam_offset, jam.asset_id AS jam_asset_id,
       {great_circle_km("fix.latitude", "fix.longitude", "jam.latitude", "jam.longitude")} AS distance_km
FROM fixes fix JOIN jams jam ON fix.asset_id <> jam.asset_id AND jam.arrived_at < fix.arrived_at
WHERE {seconds_between("jam.arrived_at", "fix.arrived_at")} <= 1800
    AND (fix.arrived_at >= cleared_at) IS NOT TRUE AND distance_km <= 25
QUALIFY row_number() OVER (
    PARTITION BY fix.msg_offset ORDER BY round(distance_km, 9), jam_offset DESC) = 1"""
