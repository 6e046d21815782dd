"""DuckDB SQL equivalent of :mod:`haulscope.plans.retention`."""

from haulscope.functions.expressions_sql import DELAY_COUNT, UTC_DAY

TOTALS_BY_TIER_SQL = f"""
SELECT if({UTC_DAY} < DATE '2024-02-19', 'summary', 'raw') AS tier, {UTC_DAY} AS day, asset_id,
       count(*) AS readings, {DELAY_COUNT} AS delays,
       count(asset_utilization) AS utilization_n,
       coalesce(sum(asset_utilization), 0) AS utilization_sum,
       count(waiting_time) AS wait_n, coalesce(sum(waiting_time), 0)::BIGINT AS wait_sum
FROM telemetry
GROUP BY ALL"""
