"""DuckDB SQL equivalent of :mod:`haulscope.plans.routes`."""

from haulscope.functions.expressions_sql import UTC_WEEK
from haulscope.plans.geocoding_sql import GEOCODE_CACHE_SQL, LABELLED_READINGS_SQL

ROUTE_RANKING_SQL = f"""
SELECT city, avg(waiting_time) AS avg_waiting_time,
       rank() OVER (ORDER BY avg_waiting_time DESC NULLS LAST)::INTEGER AS rank
FROM ({LABELLED_READINGS_SQL})
GROUP BY city
QUALIFY rank <= 10"""

WEEKLY_ROUTE_RANKING_SQL = f"""
WITH ranked AS (
    SELECT {UTC_WEEK} AS week_start, city, count(*) AS readings,
           avg(waiting_time) AS avg_waiting_time,
           rank() OVER (PARTITION BY week_start ORDER BY avg_waiting_time DESC)::INTEGER AS rank
    FROM ({LABELLED_READINGS_SQL})
    WHERE event_time IS NOT NULL AND waiting_time IS NOT NULL
    GROUP BY week_start, city
)
SELECT ranked.*, earlier.rank AS previous_rank, earlier.avg_waiting_time AS previous_avg
FROM ranked
LEFT JOIN ranked earlier
    ON earlier.city = ranked.city AND earlier.week_start = ranked.week_start - 7
WHERE ranked.rank <= 10"""

CACHED_ROUTE_RANKING_SQL = f"""
SELECT coalesce(cache.city, labelled.city) AS city, count(*) AS readings,
       count(cache.city) AS cached_readings, avg(waiting_time) AS avg_waiting_time,
       rank() OVER (ORDER BY avg_waiting_time DESC NULLS LAST)::INTEGER AS rank
FROM ({LABELLED_READINGS_SQL}) labelled
LEFT JOIN ({GEOCODE_CACHE_SQL}) cache USING (latitude, longitude)
GROUP BY 1
QUALIFY rank <= 10"""

SMOOTHED_ROUTE_RANKING_SQL = f"""
SELECT city, count(*) AS readings, avg(waiting_time) AS avg_waiting_time,
       (sum(waiting_time) + 20 * any_value(fleet_mean)) / (count(*) + 20) AS expected_wait,
       rank() OVER (ORDER BY expected_wait DESC)::INTEGER AS rank
FROM (
    SELECT *, avg(waiting_time) OVER () AS fleet_mean
    FROM ({LABELLED_READINGS_SQL}) WHERE waiting_time >= 0
)
GROUP BY city
QUALIFY rank <= 10"""
