"""DuckDB SQL equivalents of the queries in :mod:`haulscope.streaming.windows`."""

from haulscope.functions.expressions_sql import (
    ARRIVAL_ORDER,
    DELAY_COUNT,
    round_half_even,
    seconds_between,
    window_start,
)
from haulscope.sources.topic_sql import RECORDS_SQL

ARRIVAL_WAIT_WINDOWS_SQL = f"""
SELECT asset_id, ({window_start("arrived_at")} + 300) * 1000 AS window_end_ms,
       {round_half_even("avg(waiting_time)")} AS avg_wait, count(*) AS n
FROM ({RECORDS_SQL})
WHERE waiting_time IS NOT NULL
GROUP BY asset_id, window_end_ms"""

EVENT_TIME_WAIT_WINDOWS_SQL = f"""
SELECT asset_id, ({window_start("event_time")} + 300) * 1000 AS window_end_ms,
       {round_half_even("avg(waiting_time)")} AS avg_wait, count(*) AS n
FROM ({RECORDS_SQL})
WHERE waiting_time IS NOT NULL AND abs({seconds_between("event_time", "arrived_at")}) <= 600
GROUP BY asset_id, window_end_ms"""

SLIDING_WAITS_SQL = f"""
SELECT asset_id, window_end, count(*) AS n, avg(waiting_time) AS avg_wait,
       max(waiting_time) AS max_wait
FROM (
    SELECT *, to_timestamp({window_start("arrived_at")} + unnest([300, 600, 900])) AS window_end
    FROM ({RECORDS_SQL}) WHERE isfinite(waiting_time)
)
GROUP BY ALL"""

SESSIONS_SQL = f"""
SELECT asset_id, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS records,
       {DELAY_COUNT} AS delays, avg(waiting_time) FILTER (isfinite(waiting_time)) AS avg_wait,
       {seconds_between("ended_at", "max(ended_at) OVER ()")} > 1800 AS went_silent
FROM (
    SELECT *, count(*) FILTER (gap > 1800) OVER ({ARRIVAL_ORDER}) AS session
    FROM (
        SELECT *, {seconds_between(f"lag(arrived_at) OVER ({ARRIVAL_ORDER})", "arrived_at")} AS gap
        FROM ({RECORDS_SQL})
    )
)
GROUP BY asset_id, session"""
