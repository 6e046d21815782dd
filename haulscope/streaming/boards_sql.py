"""DuckDB SQL equivalents of the queries in :mod:`haulscope.streaming.boards`."""

from haulscope.functions.expressions_sql import (
    CRITICAL,
    DELAY_COUNT,
    UTC_DAY,
    round_half_up,
    seconds_between,
    window_start,
)
from haulscope.plans.geocoding_sql import LABELLED_READINGS_SQL
from haulscope.sources.topic_sql import RECORDS_SQL

LATEST_STATES_SQL = f"""
SELECT asset_id, msg_offset, event_time, latitude, longitude, shipment_status, traffic_status,
       {CRITICAL} AS is_critical
FROM ({RECORDS_SQL})
WHERE {seconds_between("arrived_at", "event_time")} <= 600
QUALIFY row_number() OVER (
    PARTITION BY asset_id ORDER BY event_time DESC, arrived_at DESC, msg_offset DESC) = 1"""

SERVED_SCORES_SQL = f"""
SELECT asset_id, count(*) FILTER (NOT live) AS batch_readings,
       count(*) FILTER (live) AS live_readings,
       {round_half_up("avg(asset_utilization) FILTER (isfinite(asset_utilization))")}
           AS avg_utilization_score,
       {DELAY_COUNT} AS total_delay_count
FROM (
    SELECT asset_id, asset_utilization, logistics_delay, false AS live FROM telemetry
    WHERE event_time IS NULL OR event_time < TIMESTAMPTZ '2024-03-04 00:00:00+00'
    UNION ALL
    SELECT asset_id, asset_utilization, logistics_delay, true FROM ({RECORDS_SQL})
    WHERE event_time >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
)
GROUP BY asset_id"""

DAILY_REASON_LEADERBOARDS_SQL = f"""
SELECT {UTC_DAY} AS day, logistics_delay_reason, count(*) AS count,
       row_number() OVER (PARTITION BY day ORDER BY count DESC, logistics_delay_reason)::INTEGER
           AS position
FROM ({RECORDS_SQL})
WHERE event_time IS NOT NULL AND logistics_delay = 1 AND logistics_delay_reason NOT IN ('', 'None')
GROUP BY day, logistics_delay_reason
QUALIFY position <= 5"""

HOURLY_ROUTE_RANKING_SQL = f"""
WITH telemetry AS MATERIALIZED (SELECT * FROM ({RECORDS_SQL}) WHERE isfinite(waiting_time))
SELECT to_timestamp({window_start("arrived_at", 3600)}) AS hour_start, city, count(*) AS n,
       avg(waiting_time) AS avg_waiting_time,
       rank() OVER (PARTITION BY hour_start ORDER BY avg_waiting_time DESC)::INTEGER AS rank
FROM ({LABELLED_READINGS_SQL})
GROUP BY hour_start, city
QUALIFY rank <= 10"""
