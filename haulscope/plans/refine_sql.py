"""DuckDB SQL equivalent of :mod:`haulscope.plans.refine`."""

from haulscope.plans.report_sql import ALL_RESULT_ROWS_SQL
from haulscope.sources.csv_export_sql import DATA_ROWS_SQL

REFINED_ROWS_SQL = f"""
WITH telemetry AS MATERIALIZED ({DATA_ROWS_SQL})
SELECT * EXCLUDE (position) FROM ({ALL_RESULT_ROWS_SQL})
UNION ALL
SELECT 'ingest', NULL, NULL, count(*), NULL FROM telemetry"""
