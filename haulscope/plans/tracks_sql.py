"""DuckDB SQL equivalents of :mod:`haulscope.plans.tracks`."""

from haulscope.functions.expressions_sql import (
    HISTORY_ORDER,
    IS_FIX,
    HAS_ASSET_AND_TIME,
    UTC_DAY,
    great_circle_km,
    seconds_between,
    window_start,
)
from haulscope.plans.geocoding_sql import LABELLED_READINGS_SQL

_FIXES_WITH_NEIGHBOURS = f"""
SELECT *, lag(telemetry) OVER history AS back, lead(telemetry) OVER history AS ahead
FROM telemetry WHERE {HAS_ASSET_AND_TIME} AND {IS_FIX}
WINDOW history AS ({HISTORY_ORDER})"""

_KM_FROM_PREVIOUS = great_circle_km(
    "back.latitude", "back.longitude", "latitude", "longitude"
)

DAILY_DISTANCE_SQL = f"""
SELECT asset_id, {UTC_DAY} AS day, count(*) AS hops,
       count(*) FILTER (impossible) AS impossible_hops,
       coalesce(sum(km) FILTER (NOT impossible), 0) AS distance_km,
       coalesce(sum(km) FILTER (NOT impossible AND back.traffic_status = 'Heavy'), 0) AS heavy_km
FROM (
    SELECT *, {_KM_FROM_PREVIOUS} AS km,
           km > 1 + {seconds_between("back.event_time", "event_time")} * 150 / 3600 AS impossible
    FROM ({_FIXES_WITH_NEIGHBOURS}) WHERE back IS NOT NULL
)
GROUP BY ALL"""

POSITION_SPIKES_SQL = f"""
SELECT reading_id, asset_id, event_time, {_KM_FROM_PREVIOUS} AS km_from_previous,
       {great_circle_km("latitude", "longitude", "ahead.latitude", "ahead.longitude")} AS km_to_next
FROM ({_FIXES_WITH_NEIGHBOURS})
WHERE km_from_previous > 1 + {seconds_between("back.event_time", "event_time")} * 150 / 3600
  AND km_to_next > 1 + {seconds_between("event_time", "ahead.event_time")} * 150 / 3600
  AND {great_circle_km("back.latitude", "back.longitude", "ahead.latitude", "ahead.longitude")}
      <= 1 + {seconds_between("back.event_time", "ahead.event_time")} * 150 / 3600"""

PLACE_VISITS_SQL = f"""
SELECT first(reading_id ORDER BY event_time, reading_id) AS reading_id, asset_id, place_id,
       min(event_time) AS entered_at, max(event_time) AS left_at,
       {seconds_between("entered_at", "left_at")} AS dwell_seconds,
       count(*) AS readings, avg(waiting_time) AS avg_waiting_time
FROM (
    SELECT *, count(*) FILTER (stays IS NOT TRUE) OVER ({HISTORY_ORDER}) AS visit
    FROM (
        SELECT *, place_id = lag(place_id) OVER history
                  AND {seconds_between("lag(event_time) OVER history", "event_time")} <= 1800 AS stays
        FROM ({LABELLED_READINGS_SQL}) WHERE {HAS_ASSET_AND_TIME} AND {IS_FIX}
        WINDOW history AS ({HISTORY_ORDER})
    )
)
WHERE place_id IS NOT NULL
GROUP BY asset_id, visit, place_id"""

PEAK_OCCUPANCY_SQL = f"""
WITH visits AS ({PLACE_VISITS_SQL}), moments AS (
    SELECT place_id, entered_at AS event_time FROM visits
    UNION
    SELECT place_id, to_timestamp(unnest(generate_series(
        {window_start("entered_at", 86400)} + 86400, {window_start("left_at", 86400)}, 86400)))
    FROM visits
)
SELECT place_id, {UTC_DAY} AS day, sum(arriving)::BIGINT AS arrivals, max(present) AS peak_visits
FROM (
    SELECT place_id, event_time, count(*) FILTER (entered_at = event_time) AS arriving,
           count(*) AS present
    FROM moments JOIN visits USING (place_id)
    WHERE event_time BETWEEN entered_at AND left_at
    GROUP BY place_id, event_time
)
GROUP BY place_id, day"""
