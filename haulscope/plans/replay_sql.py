"""DuckDB SQL equivalent of :mod:`haulscope.plans.replay`."""

from haulscope.functions.expressions_sql import HEADERS
from haulscope.sources.csv_export_sql import DATA_ROWS_SQL

REPLAYED_MESSAGES_SQL = f"""
SELECT line_id, epoch_ms(event_time) AS event_time_ms,
       left(to_json(map({HEADERS}, list_resize(fields, 10)))::VARCHAR, -1)
           || if(len(fields) > 10, ',"null":' || to_json(fields[11:]), '') || '}}' AS payload,
       fields[2] AS asset_id, fields[7] AS waiting_time, fields[10] AS logistics_delay_reason
FROM ({DATA_ROWS_SQL})"""
