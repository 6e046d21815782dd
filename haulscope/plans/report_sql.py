"""DuckDB SQL equivalent of :mod:`haulscope.plans.report`."""

from haulscope.plans.delays_sql import TOP_DELAY_REASONS_SQL
from haulscope.plans.routes_sql import ROUTE_RANKING_SQL
from haulscope.plans.scores_sql import ASSET_SCORES_SQL

ALL_RESULT_ROWS_SQL = f"""
SELECT 'asset_scores' AS result,
       row_number() OVER (ORDER BY asset_id NULLS FIRST)::INTEGER AS position,
       asset_id AS label, avg_utilization_score AS average, total_delay_count AS total,
       NULL::INTEGER AS rank
FROM ({ASSET_SCORES_SQL})
UNION ALL
SELECT 'top_delays', row_number() OVER (ORDER BY count DESC, logistics_delay_reason)::INTEGER,
       logistics_delay_reason, NULL, count, NULL
FROM ({TOP_DELAY_REASONS_SQL})
UNION ALL
SELECT 'route_rankings', row_number() OVER (ORDER BY rank, city)::INTEGER,
       city, avg_waiting_time, NULL, rank
FROM ({ROUTE_RANKING_SQL})"""

REPORT_ROWS_SQL = f"SELECT * FROM ({ALL_RESULT_ROWS_SQL}) WHERE position <= 10"
