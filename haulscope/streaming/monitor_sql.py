"""DuckDB SQL equivalents of the queries in :mod:`haulscope.streaming.monitor`."""

from haulscope.functions.expressions_sql import CRITICAL
from haulscope.sources.csv_export_sql import DATA_ROWS_SQL
from haulscope.streaming.alerts_sql import LIVE_ALERTS_SQL
from haulscope.streaming.windows_sql import ARRIVAL_WAIT_WINDOWS_SQL

MONITOR_OUTPUT_SQL = f"""
SELECT alert_type AS kind, asset_id, msg_offset, NULL::BIGINT AS window_end_ms,
       NULL::DOUBLE AS avg_wait, message AS report_line
FROM ({LIVE_ALERTS_SQL})
UNION ALL
SELECT 'WINDOW', asset_id, NULL, window_end_ms, avg_wait,
       'WINDOW REPORT: Asset=' || asset_id
           || ' | AvgWait=' || if(isnan(avg_wait), 'nan', avg_wait::VARCHAR)
           || ' | Time=' || window_end_ms
FROM ({ARRIVAL_WAIT_WINDOWS_SQL})"""

REPLAYED_ALERT_TOTALS_SQL = f"""
SELECT sender AS asset_id, count(*) AS records,
       count(*) FILTER (changed AND critical) AS raised,
       count(*) FILTER (changed AND NOT critical) AS cleared,
       max(line_id) FILTER (changed) AS last_alert_line_id
FROM (
    SELECT line_id, fields[2] AS sender, {CRITICAL} AS critical,
           critical <> lag(critical, 1, false) OVER (PARTITION BY sender ORDER BY line_id)
               AS changed
    FROM ({DATA_ROWS_SQL})
)
WHERE sender IS NOT NULL
GROUP BY sender"""
