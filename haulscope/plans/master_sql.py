"""DuckDB SQL equivalent of :mod:`haulscope.plans.master`."""

from haulscope.functions.expressions_sql import HAS_ASSET_AND_TIME, READING
from haulscope.plans.report_sql import ALL_RESULT_ROWS_SQL
from haulscope.sources.csv_export_sql import DATA_ROWS_SQL
from haulscope.sources.topic_sql import RECORDS_SQL

_CLEANED_COLUMNS_SQL = ", ".join(
    [
        f"nullif({column}, '') AS {column}"
        for column in (
            "asset_id",
            "shipment_status",
            "traffic_status",
            "logistics_delay_reason",
        )
    ]
    + [
        f"if(isfinite({column}), {column}, NULL) AS {column}"
        for column in ("latitude", "longitude", "waiting_time", "asset_utilization")
    ]
)

REBUILT_MASTER_SQL = f"""
WITH offered AS (
    SELECT * REPLACE ({_CLEANED_COLUMNS_SQL}) FROM (
        SELECT 'upload' AS source, 1 AS turn, row_number() OVER (ORDER BY line_id DESC) AS place,
               {READING}
        FROM ({DATA_ROWS_SQL})
        UNION ALL
        SELECT 'history', 2, row_number() OVER (ORDER BY reading_id DESC), {READING} FROM telemetry
        UNION ALL
        SELECT 'topic', 3, row_number() OVER (ORDER BY arrived_at, msg_offset), {READING}
        FROM ({RECORDS_SQL})
    )
), judged AS MATERIALIZED (
    SELECT *, CASE WHEN NOT ({HAS_ASSET_AND_TIME}) THEN 'set_aside'
                   WHEN row_number() OVER same_reading = 1 THEN 'kept'
                   ELSE 'superseded' END AS outcome
    FROM offered
    WINDOW same_reading AS (PARTITION BY asset_id, event_time ORDER BY turn, place)
)
SELECT * EXCLUDE (position)
FROM (WITH telemetry AS (FROM judged WHERE outcome = 'kept') FROM ({ALL_RESULT_ROWS_SQL}))
UNION ALL
SELECT outcome, source, NULL, count(turn), NULL
FROM (VALUES ('kept'), ('superseded'), ('set_aside')) outcomes(outcome)
CROSS JOIN (VALUES ('upload'), ('history'), ('topic')) sources(source)
LEFT JOIN judged USING (outcome, source)
GROUP BY outcome, source"""
