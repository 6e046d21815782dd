"""DuckDB SQL equivalent of :mod:`haulscope.plans.maps`."""

from haulscope.functions.expressions_sql import CRITICAL, NORMALIZED_LONGITUDE, IS_FIX
from haulscope.plans.geocoding_sql import LABELLED_READINGS_SQL

HEATMAP_SQL = f"""
SELECT cells_per_degree, floor(latitude * cells_per_degree)::INTEGER AS cell_y,
       floor({NORMALIZED_LONGITUDE} * cells_per_degree)::INTEGER AS cell_x,
       count(*) AS readings, count(*) FILTER ({CRITICAL}) AS critical_readings,
       avg(waiting_time) AS avg_waiting_time
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM telemetry WHERE {IS_FIX})
GROUP BY ALL"""

CONGESTION_ZONES_SQL = f"""
WITH RECURSIVE cells AS (
    SELECT floor(latitude * 16)::INTEGER AS cell_y, floor({NORMALIZED_LONGITUDE} * 16)::INTEGER AS cell_x,
           count(*) FILTER (traffic_status = 'Heavy') AS heavy_readings
    FROM telemetry
    WHERE {IS_FIX} AND shipment_status = 'In Transit'
    GROUP BY ALL
    HAVING heavy_readings >= 2 AND heavy_readings * 4 >= count(*)
), links AS MATERIALIZED (
    SELECT [a.cell_y, a.cell_x] AS here, [b.cell_y, b.cell_x] AS there
    FROM cells a JOIN cells b ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
    WHERE abs(a.cell_x - b.cell_x) IN (0, 1, 5759)
), reached AS (
    SELECT here AS origin, here FROM links GROUP BY here HAVING here = min(there)
    UNION
    SELECT origin, there FROM reached JOIN links USING (here)
)
SELECT cell_y, cell_x, heavy_readings, first_cell[1] AS zone_y, first_cell[2] AS zone_x,
       count(*) OVER (PARTITION BY first_cell) AS zone_cells
FROM cells
JOIN (SELECT here, min(origin) AS first_cell FROM reached GROUP BY here)
    ON here = [cell_y, cell_x]"""

GAZETTEER_GAPS_SQL = f"""
SELECT floor(latitude * 4)::INTEGER AS cell_y, floor({NORMALIZED_LONGITUDE} * 4)::INTEGER AS cell_x,
       count(*) AS readings, count(*) - count(place_id) AS without_place,
       count(*) FILTER (city = 'Unknown Location') AS without_name
FROM ({LABELLED_READINGS_SQL})
WHERE {IS_FIX}
GROUP BY cell_y, cell_x
HAVING without_place > 0 OR without_name > 0"""
