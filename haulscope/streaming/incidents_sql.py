"""DuckDB SQL equivalents of the queries in :mod:`haulscope.streaming.incidents`."""

from haulscope.functions.expressions_sql import (
    ARRIVAL_ORDER,
    seconds_between,
    window_start,
)
from haulscope.sources.topic_sql import RECORDS_SQL
from haulscope.streaming.alerts_sql import STATE_CHANGES_SQL

ESCALATIONS_SQL = f"""
WITH records AS MATERIALIZED ({RECORDS_SQL}),
alerts AS (
    SELECT *, arrived_at + INTERVAL 15 MINUTES AS deadline,
           lead(arrived_at) OVER ({ARRIVAL_ORDER}) AS cleared_at
    FROM ({STATE_CHANGES_SQL})
)
SELECT a.msg_offset, asset_id, a.arrived_at AS raised_at, deadline AS escalated_at,
       count(*) AS critical_records
FROM alerts a JOIN records r USING (asset_id)
WHERE a.critical AND (cleared_at IS NULL OR cleared_at > deadline)
  AND deadline < (SELECT max(arrived_at) FROM records)
  AND (r.arrived_at, r.msg_offset) >= (a.arrived_at, a.msg_offset) AND r.arrived_at <= deadline
GROUP BY ALL"""

DELAYS_AFTER_ALERTS_SQL = f"""
SELECT a.msg_offset, a.asset_id, count(r.msg_offset) AS delay_reports,
       first(r.msg_offset ORDER BY r.arrived_at, r.msg_offset) AS first_delay_offset,
       first(r.logistics_delay_reason ORDER BY r.arrived_at, r.msg_offset) AS first_reason,
       min({seconds_between("a.arrived_at", "r.arrived_at")}) AS lead_seconds
FROM (SELECT * FROM ({STATE_CHANGES_SQL}) WHERE critical) a
LEFT JOIN (SELECT * FROM ({RECORDS_SQL}) WHERE logistics_delay = 1) r
       ON r.asset_id = a.asset_id
      AND r.arrived_at > a.arrived_at AND r.arrived_at <= a.arrived_at + INTERVAL 30 MINUTES
GROUP BY ALL"""

STUCK_ASSETS_SERIES_SQL = f"""
WITH windows AS (
    SELECT unnest(generate_series(min(start), max(start), 300)) AS start
    FROM (SELECT {window_start("arrived_at")} AS start FROM ({RECORDS_SQL}))
), counted AS (
    SELECT start, count(*) FILTER (critical) AS raised, count(*) FILTER (NOT critical) AS cleared
    FROM windows LEFT JOIN ({STATE_CHANGES_SQL}) ON start = {window_start("arrived_at")}
    GROUP BY start
)
SELECT to_timestamp(start + 300) AS window_end, raised, cleared,
       sum(raised - cleared) OVER (ORDER BY start)::BIGINT AS critical_assets
FROM counted"""
