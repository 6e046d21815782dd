"""DuckDB SQL equivalent of the rows stored by :mod:`haulscope.streaming.compaction`."""

from haulscope.sources.topic_sql import DEAD_LETTERS_SQL
from haulscope.streaming.alerts_sql import LIVE_ALERTS_SQL
from haulscope.streaming.windows_sql import ARRIVAL_WAIT_WINDOWS_SQL

MONITOR_TABLES_SQL = f"""
SELECT 'alerts' AS stored_table, asset_id, msg_offset, NULL::BIGINT AS window_end_ms,
       NULL::DOUBLE AS avg_wait, NULL::BIGINT AS n, message AS content
FROM ({LIVE_ALERTS_SQL})
UNION ALL
SELECT 'windows', asset_id, NULL, window_end_ms, avg_wait, n, NULL
FROM ({ARRIVAL_WAIT_WINDOWS_SQL})
UNION ALL
SELECT 'rejected', NULL, msg_offset, NULL, NULL, NULL, payload FROM ({DEAD_LETTERS_SQL})"""
