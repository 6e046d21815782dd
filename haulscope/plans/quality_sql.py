"""DuckDB SQL equivalent of :mod:`haulscope.plans.quality`."""

from haulscope.functions.expressions_sql import (
    CRITICAL,
    HAS_ASSET_AND_TIME,
    UTC_DAY,
    seconds_between,
    window_start,
)
from haulscope.sources.topic_sql import RECORDS_SQL

_EMPTY_OR_UNTRIMMED = "value = '' OR value LIKE ' %' OR value LIKE '% '"
_IMPLAUSIBLE_PREDICATES = {
    "asset_id": _EMPTY_OR_UNTRIMMED,
    "latitude": "value NOT BETWEEN -90 AND 90",
    "longitude": "value NOT BETWEEN -180 AND 180",
    "shipment_status": _EMPTY_OR_UNTRIMMED,
    "traffic_status": _EMPTY_OR_UNTRIMMED,
    "waiting_time": "value < 0",
    "asset_utilization": "value NOT BETWEEN 0 AND 100",
    "logistics_delay": "value NOT IN (0, 1)",
    "logistics_delay_reason": _EMPTY_OR_UNTRIMMED,
}

FIELD_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT day, '{field}' AS field, count(*) AS readings, count(*) - count(value) AS missing,
           count(*) FILTER ({predicate}) AS implausible, count(DISTINCT value) AS distinct_values
    FROM (SELECT {UTC_DAY} AS day, {field} AS value FROM telemetry)
    GROUP BY day""" for field, predicate in _IMPLAUSIBLE_PREDICATES.items())

_PER_READING = f"""
SELECT {UTC_DAY} AS day, asset_id, event_time, true AS present,
       max(waiting_time::DOUBLE) FILTER (isfinite(waiting_time::DOUBLE)) AS wait"""

LAYER_DIFFERENCES_SQL = f"""
WITH stored AS ({_PER_READING} FROM telemetry WHERE {HAS_ASSET_AND_TIME} GROUP BY ALL),
     live AS ({_PER_READING} FROM ({RECORDS_SQL}) WHERE {HAS_ASSET_AND_TIME} GROUP BY ALL)
SELECT day, asset_id,
       count(*) FILTER (stored.present AND live.present) AS in_both,
       count(*) FILTER (live.present IS NULL) AS only_history,
       count(*) FILTER (stored.present IS NULL) AS only_topic,
       count(*) FILTER (stored.present AND live.present AND stored.wait IS DISTINCT FROM live.wait)
           AS wait_differs
FROM stored FULL JOIN live USING (day, asset_id, event_time)
WHERE day IN (SELECT day FROM stored INTERSECT SELECT day FROM live)
GROUP BY day, asset_id"""

WATERMARK_LOSSES_SQL = f"""
WITH marked AS (
    SELECT asset_id, event_time,
           max(event_time) FILTER (event_time <= arrived_at) OVER (
               ORDER BY arrived_at, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS high_mark
    FROM ({RECORDS_SQL}) WHERE event_time IS NOT NULL
)
SELECT allowance_minutes, (SELECT count(*) FROM marked) AS records, count(asset_id) AS late_records,
       count(DISTINCT asset_id) AS late_assets,
       count(DISTINCT {window_start("event_time")} || ' ' || asset_id) AS late_windows
FROM (SELECT unnest([0, 1, 5, 10, 30, 60, 360]) AS allowance_minutes)
LEFT JOIN marked ON {seconds_between("event_time", "high_mark")} > allowance_minutes * 60
GROUP BY allowance_minutes"""

ALERT_ORDER_DIFFERENCES_SQL = f"""
SELECT asset_id, count(*) FILTER (live AND in_order) AS confirmed,
       count(*) FILTER (NOT in_order) AS spurious, count(*) FILTER (NOT live) AS missed
FROM (
    SELECT asset_id, critical AND NOT lag(critical, 1, false) OVER by_arrival AS live,
           critical AND NOT lag(critical, 1, false) OVER by_tracker AS in_order
    FROM (SELECT *, {CRITICAL} AS critical FROM ({RECORDS_SQL}) WHERE {HAS_ASSET_AND_TIME})
    WINDOW by_arrival AS (PARTITION BY asset_id ORDER BY arrived_at, msg_offset),
           by_tracker AS (PARTITION BY asset_id ORDER BY event_time, msg_offset)
)
WHERE live OR in_order
GROUP BY asset_id"""
