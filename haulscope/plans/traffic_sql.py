"""DuckDB SQL equivalents of :mod:`haulscope.plans.traffic`."""

from haulscope.functions.expressions_sql import (
    ALERT_COLUMNS,
    CRITICAL,
    DELAY_COUNT,
    HISTORY_ORDER,
    HAS_ASSET_AND_TIME,
    UTC_HOUR,
    seconds_between,
)
from haulscope.plans.geocoding_sql import NEAREST_PLACE_LABELS_SQL

HISTORY_ALERTS_SQL = f"""
SELECT reading_id, asset_id, event_time, {ALERT_COLUMNS}
FROM (SELECT *, {CRITICAL} AS critical FROM telemetry WHERE {HAS_ASSET_AND_TIME})
QUALIFY critical <> lag(critical, 1, false) OVER ({HISTORY_ORDER})"""

EPISODES_SQL = f"""
SELECT arg_min(reading_id, turn) AS reading_id, asset_id, min(event_time) AS started_at,
       arg_max_null(next_time, turn) AS cleared_at,
       {seconds_between("started_at", "cleared_at")} AS duration_seconds,
       count(*) AS readings, {DELAY_COUNT} AS delays, max(waiting_time) AS max_waiting_time
FROM (
    SELECT *, row_number() OVER history AS turn, lead(event_time) OVER history AS next_time,
           count(*) FILTER (NOT {CRITICAL}) OVER history AS normal_so_far
    FROM telemetry WHERE {HAS_ASSET_AND_TIME}
    WINDOW history AS ({HISTORY_ORDER})
)
WHERE {CRITICAL}
GROUP BY asset_id, normal_so_far"""

CONGESTED_PLACES_SQL = f"""
SELECT city, count(*) AS episodes, count(*) - count(cleared_at) AS open_episodes,
       count(DISTINCT asset_id) AS assets, coalesce(sum(duration_seconds), 0) AS stuck_seconds,
       median(duration_seconds) AS median_seconds,
       rank() OVER (ORDER BY stuck_seconds DESC)::INTEGER AS rank
FROM ({EPISODES_SQL}) JOIN ({NEAREST_PLACE_LABELS_SQL}) USING (reading_id)
GROUP BY city"""

TRANSITION_PROBABILITIES_SQL = f"""
SELECT hour_of_day, from_status, to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_of_day, from_status) AS probability
FROM (
    SELECT {UTC_HOUR} AS hour_of_day, traffic_status AS from_status,
           lead(traffic_status) OVER history AS to_status,
           {seconds_between("event_time", "lead(event_time) OVER history")} AS gap
    FROM telemetry WHERE {HAS_ASSET_AND_TIME}
    WINDOW history AS ({HISTORY_ORDER})
)
WHERE gap <= 1800 AND from_status IS NOT NULL AND to_status IS NOT NULL
GROUP BY hour_of_day, from_status, to_status"""

ALERTS_BY_HOLD_OFF_SQL = f"""
SELECT hold_off_minutes, count(*) FILTER (lasts) AS alerts,
       count(*) FILTER (NOT lasts) AS suppressed_alerts,
       coalesce(sum(delays) FILTER (lasts), 0)::BIGINT AS covered_delays,
       coalesce(sum(delays) FILTER (NOT lasts), 0)::BIGINT AS missed_delays
FROM (
    SELECT *, cleared_at IS NULL OR duration_seconds >= hold_off_minutes * 60 AS lasts
    FROM (SELECT *, unnest([0, 2, 5, 10, 15, 30]) AS hold_off_minutes FROM ({EPISODES_SQL}))
)
GROUP BY hold_off_minutes"""
