"""DuckDB SQL equivalents of :mod:`haulscope.plans.trips`."""

from haulscope.functions.expressions_sql import (
    DELAY_COUNT,
    HISTORY_ORDER,
    IS_FIX,
    HAS_ASSET_AND_TIME,
    seconds_between,
)
from haulscope.plans.geocoding_sql import LABELLED_READINGS_SQL

# A trip spans two consecutive stops of an asset with at least one in-transit fix between them.
TRIPS_SQL = f"""
SELECT reading_id AS trip_id, asset_id, event_time AS departed_at,
       lead(event_time) OVER stops AS ended_at,
       {seconds_between("departed_at", "ended_at")} AS duration_seconds,
       place_id AS origin_place_id, lead(place_id) OVER stops AS destination_place_id,
       lead(turn) OVER stops - turn - 1 AS readings,
       lead(delays_before) OVER stops - delays_so_far AS delays
FROM (
    SELECT *, row_number() OVER history AS turn, {DELAY_COUNT} OVER history AS delays_so_far,
           delays_so_far - if(logistics_delay = 1, 1, 0) AS delays_before
    FROM ({LABELLED_READINGS_SQL})
    WHERE {HAS_ASSET_AND_TIME} AND {IS_FIX} AND shipment_status IS NOT NULL
    WINDOW history AS ({HISTORY_ORDER})
)
WHERE shipment_status <> 'In Transit'
WINDOW stops AS ({HISTORY_ORDER})
QUALIFY readings > 0"""

LANES_SQL = f"""
SELECT origin_place_id, destination_place_id, count(*) AS trips, count(DISTINCT asset_id) AS assets,
       quantile_cont(duration_seconds, 0.5) AS median_seconds,
       quantile_cont(duration_seconds, 0.9) AS p90_seconds,
       count(*) FILTER (delays > 0) / count(*) AS delayed_share
FROM ({TRIPS_SQL})
WHERE origin_place_id <> destination_place_id
GROUP BY ALL"""
