"""DuckDB SQL equivalent of :mod:`haulscope.plans.scores`."""

from haulscope.functions.expressions_sql import (
    DELAY_COUNT,
    HAS_ASSET_AND_TIME,
    UTC_DAY,
    UTC_WEEK,
    round_half_up,
)

ASSET_SCORES_SQL = f"""
SELECT asset_id,
       {round_half_up("avg(asset_utilization)")} AS avg_utilization_score,
       {DELAY_COUNT} AS total_delay_count
FROM telemetry
GROUP BY asset_id"""

SCORES_AFTER_EACH_WEEK_SQL = f"""
WITH readings AS (SELECT *, {UTC_WEEK} AS week FROM telemetry)
SELECT loads.week AS week_start, loads.asset_id, count(*) AS readings,
       {round_half_up("avg(asset_utilization)")} AS avg_utilization_score,
       {DELAY_COUNT} AS total_delay_count
FROM (SELECT DISTINCT week, asset_id FROM readings) loads
JOIN readings ON readings.asset_id IS NOT DISTINCT FROM loads.asset_id
WHERE readings.week IS NULL OR readings.week <= loads.week
GROUP BY ALL"""

DAILY_TREND_SQL = f"""
WITH readings AS (
    SELECT asset_id, {UTC_DAY} AS day, logistics_delay,
           if(isfinite(asset_utilization), asset_utilization, NULL) AS utilization
    FROM telemetry WHERE {HAS_ASSET_AND_TIME}
)
SELECT DISTINCT ON (asset_id, day) asset_id, day,
       count(*) OVER that_day AS readings,
       {DELAY_COUNT} OVER that_day AS delays,
       avg(utilization) OVER that_day AS avg_utilization,
       avg(utilization) OVER that_week AS avg_utilization_7d,
       {DELAY_COUNT} OVER that_week / count(*) OVER that_week AS delay_rate_7d
FROM readings
WINDOW that_day AS (PARTITION BY asset_id, day),
       that_week AS (PARTITION BY asset_id ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)"""
