"""DuckDB SQL equivalent of the line parsing in :mod:`haulscope.sources.csv_export`."""

from haulscope.functions.expressions_sql import TYPED_READING

DATA_ROWS_SQL = f"""
SELECT *, {TYPED_READING}
FROM (
    SELECT *, list_transform(fields, lambda field: nullif(field, '')) AS texts
    FROM (
        SELECT *, list_transform(
                   regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                   lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
               ) AS fields
        FROM telemetry_csv
        WHERE line_no <> 1 AND trim(raw_line, ' ') <> ''
    )
)"""
