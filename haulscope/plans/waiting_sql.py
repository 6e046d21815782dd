"""DuckDB SQL equivalents of :mod:`haulscope.plans.waiting`."""

from haulscope.functions.expressions_sql import (
    HAS_ASSET_AND_TIME,
    round_half_even,
    window_start,
)
from haulscope.plans.geocoding_sql import LABELLED_READINGS_SQL

HISTORY_WAIT_WINDOWS_SQL = f"""
SELECT asset_id, ({window_start("event_time")} + 300) * 1000 AS window_end_ms,
       {round_half_even("avg(waiting_time)")} AS avg_wait, count(*) AS n
FROM telemetry
WHERE {HAS_ASSET_AND_TIME} AND waiting_time IS NOT NULL
GROUP BY asset_id, window_end_ms"""

WAIT_OUTLIERS_SQL = f"""
SELECT reading_id, asset_id, place_id, waiting_time,
       quantile_cont(waiting_time, 0.25) OVER place AS q1,
       quantile_cont(waiting_time, 0.75) OVER place AS q3
FROM ({LABELLED_READINGS_SQL})
WHERE waiting_time IS NOT NULL AND place_id IS NOT NULL
WINDOW place AS (PARTITION BY place_id)
QUALIFY count(*) OVER place >= 20 AND waiting_time > q3 + 3 * (q3 - q1)"""
