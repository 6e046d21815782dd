"""DuckDB SQL equivalents of the queries in :mod:`haulscope.streaming.intake`."""

from haulscope.functions.expressions_sql import (
    READING,
    UTC_DAY,
    seconds_between,
    window_start,
)
from haulscope.sources.topic_sql import RECORDS_SQL

DEDUPLICATED_MESSAGES_SQL = f"""
SELECT first(msg_offset ORDER BY arrived_at, msg_offset) AS msg_offset,
       min(arrived_at) AS arrived_at, asset_id, count(*) - 1 AS resends
FROM (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 600) OVER (
               PARTITION BY payload ORDER BY arrived_at, msg_offset) AS chain
    FROM (
        SELECT *, {seconds_between("lag(arrived_at) OVER same_text", "arrived_at")} AS gap
        FROM ({RECORDS_SQL}) JOIN telemetry_topic USING (msg_offset, arrived_at)
        WINDOW same_text AS (PARTITION BY payload ORDER BY arrived_at, msg_offset)
    )
)
GROUP BY payload, asset_id, chain"""

ARCHIVED_READINGS_SQL = f"""
SELECT msg_offset, {UTC_DAY} AS day, {READING}
FROM ({RECORDS_SQL}) ANTI JOIN telemetry USING (asset_id, event_time)
WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id, event_time ORDER BY arrived_at, msg_offset) = 1"""

_NON_EMPTY_WINDOWS_SQL = f"""
SELECT to_timestamp({window_start("arrived_at")} + 300) AS window_end, count(*) AS messages,
       count(*) - count(asset_id) AS rejected, count(asset_id) - count(lag_seconds) AS untimed,
       count(*) FILTER (lag_seconds > 600) AS late, count(*) FILTER (lag_seconds < -600) AS early,
       max(lag_seconds) AS max_lag_seconds
FROM telemetry_topic
LEFT JOIN (
    SELECT msg_offset, asset_id, {seconds_between("event_time", "arrived_at")} AS lag_seconds
    FROM ({RECORDS_SQL})
) USING (msg_offset)
GROUP BY window_end"""

FEED_HEALTH_SQL = f"""
WITH heard AS ({_NON_EMPTY_WINDOWS_SQL})
FROM heard
UNION ALL
SELECT window_end, 0, 0, 0, 0, 0, NULL
FROM (
    SELECT unnest(range(min(window_end), max(window_end), INTERVAL 5 MINUTE)) AS window_end
    FROM heard
)
ANTI JOIN heard USING (window_end)"""
