"""DuckDB SQL equivalents of the queries in :mod:`haulscope.streaming.scoring`."""

from haulscope.sources.topic_sql import RECORDS_SQL

WAIT_ANOMALIES_SQL = f"""
SELECT msg_offset, asset_id, traffic_status, waiting_time, baseline_mean, baseline_sd,
       (waiting_time - baseline_mean) / baseline_sd AS z_score
FROM ({RECORDS_SQL})
JOIN (
    SELECT asset_id, traffic_status, avg(waiting_time) AS baseline_mean,
           stddev_samp(waiting_time) AS baseline_sd
    FROM telemetry
    GROUP BY ALL
    HAVING count(waiting_time) >= 20 AND count(DISTINCT waiting_time) > 1
) USING (asset_id, traffic_status)
WHERE isfinite(waiting_time) AND z_score > 3"""
