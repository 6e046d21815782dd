"""DuckDB SQL equivalents of the queries in :mod:`haulscope.plans.drift`."""

from haulscope.sources.topic_sql import RECORDS_SQL

_FIELDS = """
    unnest(['waiting_time', 'asset_utilization', 'shipment_status', 'traffic_status',
            'logistics_delay']) AS field,
    unnest(list_transform([waiting_time::DOUBLE, asset_utilization],
                          lambda x: if(isfinite(x), x, NULL))) AS number,
    unnest([NULL, NULL, shipment_status, traffic_status, logistics_delay::VARCHAR]) AS category"""

FEED_DRIFT_SQL = f"""
WITH cells AS (
    SELECT NULL::DATE AS day, {_FIELDS} FROM telemetry
    UNION ALL
    SELECT make_timestamp(epoch_us(arrived_at))::DATE, {_FIELDS} FROM ({RECORDS_SQL})
), deciles AS (
    SELECT field, min(number) AS cut
    FROM (
        SELECT field, number, count(*) OVER (PARTITION BY field ORDER BY number) AS through,
               count(*) OVER (PARTITION BY field) AS n
        FROM cells WHERE day IS NULL AND number IS NOT NULL
    ), range(1, 10) tenths(k)
    WHERE through * 10 >= n * k
    GROUP BY field, k
), binned AS (
    SELECT day, field, count(*) AS n,
           if(number IS NULL, coalesce(category, ''),
              len(list_filter(coalesce(cuts, []), lambda cut: cut < number))::VARCHAR) AS bin
    FROM cells LEFT JOIN (SELECT field, list(cut) AS cuts FROM deciles GROUP BY field) USING (field)
    GROUP BY day, field, bin
), paired AS (
    SELECT days.day, field, coalesce(sum(n) FILTER (binned.day IS NOT NULL), 0)::BIGINT AS live,
           coalesce(sum(n) FILTER (binned.day IS NULL), 0)::BIGINT AS past
    FROM (SELECT DISTINCT day FROM binned WHERE day IS NOT NULL) days
    JOIN binned ON binned.day IS NULL OR binned.day = days.day
    GROUP BY days.day, field, bin
)
SELECT day, field, sum(live)::BIGINT AS records, count(*)::INTEGER AS bins,
       sum((p - q) * ln(p / q)) AS psi
FROM (
    SELECT *, (live + 0.5e0) / sum(live + 0.5e0) OVER (PARTITION BY day, field) AS p,
           (past + 0.5e0) / sum(past + 0.5e0) OVER (PARTITION BY day, field) AS q
    FROM paired
)
GROUP BY day, field"""
