"""DuckDB SQL equivalents of :mod:`haulscope.plans.uploads`."""

from haulscope.functions.expressions_sql import (
    HEADERS,
    READING,
    as_double,
    as_integer,
    as_time,
)
from haulscope.sources.csv_export_sql import DATA_ROWS_SQL

TYPED_EXPORT_SQL = f"SELECT file_name, {READING} FROM ({DATA_ROWS_SQL})"

ROWS_BY_OUTCOME_SQL = f"""
SELECT file_name, count(outcome) AS data_rows,
       count(*) FILTER (outcome = 'short') AS short_rows,
       count(*) FILTER (outcome = 'long') AS long_rows,
       count(*) FILTER (outcome = 'asset') AS no_asset,
       count(*) FILTER (outcome = 'time') AS bad_time,
       count(*) FILTER (outcome = 'number') AS bad_number,
       count(*) FILTER (outcome = 'good') AS good_rows
FROM (SELECT DISTINCT file_name FROM telemetry_csv)
LEFT JOIN (
    SELECT file_name,
           CASE WHEN len(fields) < 10 THEN 'short'
                WHEN len(fields) > 10 THEN 'long'
                WHEN asset_id IS NULL THEN 'asset'
                WHEN event_time IS NULL THEN 'time'
                WHEN list_count(list_select(texts, [3, 4, 7, 8, 9])) > list_count(
                    [latitude, longitude, waiting_time, asset_utilization, logistics_delay]
                ) THEN 'number'
                ELSE 'good' END AS outcome
    FROM ({DATA_ROWS_SQL})
) USING (file_name)
GROUP BY file_name"""

_NARROWEST_TYPE = f"""CASE
    WHEN count(text) = 0 THEN 'string'
    WHEN count(text) = count({as_integer("text")}) THEN 'int'
    WHEN count(text) = count({as_integer("text", "BIGINT")}) THEN 'bigint'
    WHEN count(text) = count({as_double("text")}) THEN 'double'
    WHEN count(text) = count({as_time("text")}) THEN 'timestamp'
    ELSE 'string' END"""

FIELD_TYPES_SQL = f"""
WITH cells AS (
    SELECT file_name, unnest({HEADERS}) AS field, unnest(texts[1:10]) AS text FROM ({DATA_ROWS_SQL})
)
SELECT file_name, field, filled, inferred_type, overall_type
FROM (
    SELECT file_name, field, count(text) AS filled, {_NARROWEST_TYPE} AS inferred_type
    FROM cells GROUP BY file_name, field
)
JOIN (SELECT field, {_NARROWEST_TYPE} AS overall_type FROM cells GROUP BY field) USING (field)"""
