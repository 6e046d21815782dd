"""DuckDB SQL equivalent of :mod:`haulscope.streaming.alerts`."""

from haulscope.functions.expressions_sql import ALERT_COLUMNS, ARRIVAL_ORDER, CRITICAL
from haulscope.sources.topic_sql import RECORDS_SQL

RECORD_STATES_SQL = f"SELECT *, {CRITICAL} AS critical FROM ({RECORDS_SQL})"

STATE_CHANGES_SQL = f"""
SELECT * FROM ({RECORD_STATES_SQL})
QUALIFY critical <> lag(critical, 1, false) OVER ({ARRIVAL_ORDER})"""

LIVE_ALERTS_SQL = f"""
SELECT msg_offset, asset_id, event_time, {ALERT_COLUMNS} FROM ({STATE_CHANGES_SQL})"""

ALERTS_AFTER_BACKLOG_SQL = f"""
SELECT msg_offset, asset_id, event_time, {ALERT_COLUMNS}
FROM ({RECORD_STATES_SQL})
WHERE arrived_at >= TIMESTAMPTZ '2024-03-04 08:00:00+00'
QUALIFY critical <> lag(critical, 1, false) OVER ({ARRIVAL_ORDER})"""

ALERTS_AFTER_HANDOVER_SQL = f"""
SELECT msg_offset, asset_id, event_time, {ALERT_COLUMNS}
FROM ({RECORD_STATES_SQL})
LEFT JOIN (
    SELECT asset_id, last({CRITICAL} ORDER BY event_time, reading_id) AS was_critical
    FROM telemetry WHERE event_time < TIMESTAMPTZ '2024-03-03 12:00:00+00'
    GROUP BY asset_id
) USING (asset_id)
WHERE arrived_at >= TIMESTAMPTZ '2024-03-03 12:00:00+00'
QUALIFY critical <> coalesce(lag(critical) OVER ({ARRIVAL_ORDER}), was_critical, false)"""
