"""DuckDB SQL equivalent of :mod:`haulscope.plans.history`."""

from haulscope.functions.expressions_sql import HAS_ASSET_AND_TIME, READING
from haulscope.sources.csv_export_sql import DATA_ROWS_SQL

DEDUPLICATED_HISTORY_SQL = f"""
SELECT telemetry.*, copies, conflicting
FROM telemetry
JOIN (
    SELECT max(reading_id) AS reading_id, count(*) AS copies,
           count(DISTINCT row({READING})) > 1 AS conflicting
    FROM telemetry
    GROUP BY asset_id, event_time, if({HAS_ASSET_AND_TIME}, NULL, reading_id)
) USING (reading_id)"""

MERGED_HISTORY_SQL = f"""
WITH upload AS (
    SELECT line_id, {READING} FROM ({DATA_ROWS_SQL})
    WHERE {HAS_ASSET_AND_TIME}
    QUALIFY line_id = max(line_id) OVER (PARTITION BY asset_id, event_time)
)
SELECT 'updated' AS action, line_id AS source_id, {READING}
FROM upload SEMI JOIN telemetry USING (asset_id, event_time)
UNION ALL
SELECT 'inserted', line_id, {READING} FROM upload ANTI JOIN telemetry USING (asset_id, event_time)
UNION ALL
SELECT 'kept', reading_id, {READING} FROM telemetry ANTI JOIN upload USING (asset_id, event_time)"""
