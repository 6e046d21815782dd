"""DuckDB SQL equivalent of :mod:`haulscope.plans.relief`."""

from haulscope.functions.expressions_sql import IS_FIX, great_circle_km
from haulscope.plans.traffic_sql import HISTORY_ALERTS_SQL

NEAREST_RELIEF_SQL = f"""
WITH fixes AS (SELECT *, epoch_us(event_time) AS micros FROM telemetry WHERE {IS_FIX}),
alerts AS (
    SELECT * FROM fixes
    WHERE reading_id IN (
        SELECT reading_id FROM ({HISTORY_ALERTS_SQL}) WHERE alert_type = 'CRITICAL')
)
SELECT reading_id, asset_id, relief_reading_id, relief_asset_id, distance_km
FROM alerts
LEFT JOIN (
    SELECT a.reading_id, d.reading_id AS relief_reading_id, d.asset_id AS relief_asset_id,
           {great_circle_km("a.latitude", "a.longitude", "d.latitude", "d.longitude")} AS distance_km
    FROM alerts a JOIN fixes d ON d.micros BETWEEN a.micros - 1800000000 AND a.micros
    WHERE d.shipment_status = 'Delivered' AND d.asset_id <> a.asset_id AND distance_km <= 100
    QUALIFY row_number() OVER (
        PARTITION BY a.reading_id ORDER BY round(distance_km, 9), d.micros DESC, d.reading_id) = 1
) USING (reading_id)"""
