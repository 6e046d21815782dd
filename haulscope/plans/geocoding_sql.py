"""DuckDB SQL equivalents of the queries in :mod:`haulscope.plans.geocoding`."""

from haulscope.functions.expressions_sql import (
    VALID_POSITION,
    great_circle_km,
    display_name,
)

# All telemetry columns plus place_id, distance_km and city. A quarter of a degree of latitude
# is more than 25 km, so three adjacent bands cover every place within the search radius.
LABELLED_READINGS_SQL = f"""
SELECT telemetry.*, place_id, distance_km,
       CASE WHEN ({VALID_POSITION}) IS NOT TRUE THEN 'Lookup Error'
            WHEN place_id IS NULL THEN 'Location not found'
            ELSE {display_name("name")} END AS city
FROM telemetry
LEFT JOIN (
    SELECT latitude, longitude, place_id,
           {great_circle_km("latitude", "longitude", "plat", "plon")} AS distance_km,
           coalesce(nullif(city, ''), nullif(town, ''), nullif(village, ''), nullif(county, ''))
               AS name
    FROM (SELECT DISTINCT latitude, longitude FROM telemetry WHERE {VALID_POSITION})
    JOIN (
        SELECT *, floor(plat * 4) + unnest([-1, 0, 1]) AS band
        FROM places WHERE plat BETWEEN -90 AND 90 AND plon BETWEEN -180 AND 180
    ) ON band = floor(latitude * 4)
    WHERE distance_km <= 25
    QUALIFY row_number() OVER (
        PARTITION BY latitude, longitude ORDER BY round(distance_km, 9), place_id) = 1
) USING (latitude, longitude)"""

NEAREST_PLACE_LABELS_SQL = f"""
SELECT reading_id, place_id, distance_km, city FROM ({LABELLED_READINGS_SQL})"""

_LABELLED_REPLIES = f"""
SELECT *, CASE WHEN NOT answered THEN 'Lookup Error'
               WHEN NOT found THEN 'Location not found'
               ELSE {display_name("(body ->> ('$.address.' || level))")} END AS city
FROM (
    SELECT *,
           (http_status = 200 AND {VALID_POSITION} AND json_type(body) = 'OBJECT') IS TRUE
               AS answered,
           (body ->> '$.error') IS NULL AS found,
           list_filter(['city', 'town', 'village', 'county'], lambda key:
               json_type(body, '$.address.' || key) = 'VARCHAR'
               AND (body ->> ('$.address.' || key)) <> '')[1] AS level
    FROM (
        SELECT DISTINCT *, if(json_valid(reply_body), reply_body, NULL) AS body
        FROM geocoder_replies
    )
)"""

REPLY_LABELS_SQL = f"""
SELECT request_id, city, if(answered AND found, level, NULL) AS name_level
FROM ({_LABELLED_REPLIES})"""

GEOCODE_CACHE_SQL = f"""
SELECT latitude, longitude, city, request_id, requested_at,
       count(*) OVER (PARTITION BY latitude, longitude) AS answers
FROM ({_LABELLED_REPLIES})
WHERE answered
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude ORDER BY requested_at DESC, request_id DESC) = 1"""
