"""DuckDB SQL equivalents of the queries in :mod:`haulscope.plans.delays`."""

from haulscope.functions.expressions_sql import DELAY_COUNT, UTC_HOUR
from haulscope.plans.geocoding_sql import LABELLED_READINGS_SQL

TOP_DELAY_REASONS_SQL = """
SELECT logistics_delay_reason, count(*) AS count
FROM telemetry
WHERE logistics_delay = 1 AND logistics_delay_reason <> 'None'
GROUP BY ALL
ORDER BY count DESC, logistics_delay_reason
LIMIT 5"""

REASONS_BY_CITY_SQL = f"""
SELECT city, logistics_delay_reason,
       row_number() OVER (PARTITION BY city ORDER BY delays DESC, logistics_delay_reason)::INTEGER
           AS position,
       delays,
       delays / sum(delays) OVER (PARTITION BY city) AS share,
       share / (sum(delays) OVER (PARTITION BY logistics_delay_reason) / sum(delays) OVER ())
           AS lift
FROM (
    SELECT city, logistics_delay_reason, count(*) AS delays
    FROM ({LABELLED_READINGS_SQL})
    WHERE logistics_delay = 1 AND logistics_delay_reason <> 'None'
    GROUP BY ALL
)
QUALIFY position <= 5"""

DELAY_CUBE_SQL = f"""
SELECT grouping(traffic_status, shipment_status, hour_of_day)::INTEGER AS rolled_up,
       traffic_status, shipment_status, hour_of_day,
       count(*) AS readings, {DELAY_COUNT} AS delays, delays / readings AS delay_rate,
       avg(waiting_time) AS avg_waiting_time, count(DISTINCT asset_id) AS assets
FROM (SELECT *, {UTC_HOUR} AS hour_of_day FROM telemetry)
GROUP BY CUBE (traffic_status, shipment_status, hour_of_day)
HAVING count(*) > 0"""
