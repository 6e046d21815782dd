"""Pieces of DuckDB SQL that the ``*_sql`` modules share.

Those modules state, as plainly as SQL can, what the jobs beside them compute. They are written
for clarity on small data, share no code with the jobs, and are what the tests compare them with.
"""

CRITICAL = (
    "coalesce(traffic_status = 'Heavy' AND shipment_status = 'In Transit', false)"
)
# Parquet statistics leave NaN out, and DuckDB skips a range check that they seem to settle.
VALID_POSITION = """latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND isfinite(latitude + longitude)"""
IS_FIX = f"{VALID_POSITION} AND NOT (latitude = 0 AND longitude = 0)"
HAS_ASSET_AND_TIME = "asset_id IS NOT NULL AND event_time IS NOT NULL"
DELAY_COUNT = "count(*) FILTER (logistics_delay = 1)"
NORMALIZED_LONGITUDE = "if(longitude = 180, -180, longitude)"

HISTORY_ORDER = "PARTITION BY asset_id ORDER BY event_time, reading_id"
ARRIVAL_ORDER = "PARTITION BY asset_id ORDER BY arrived_at, msg_offset"

UTC_DAY = "make_timestamp(epoch_us(event_time))::DATE"
UTC_WEEK = "date_trunc('week', make_timestamp(epoch_us(event_time)))::DATE"
UTC_HOUR = "hour(make_timestamp(epoch_us(event_time)))::INTEGER"

ALERT_COLUMNS = """
    if(critical, 'CRITICAL', 'INFO') AS alert_type,
    if(critical,
       'CRITICAL ALERT: Asset ' || asset_id || ' is stuck in Heavy Traffic while In Transit!',
       'INFO: Asset ' || asset_id || ' traffic has cleared.') AS message
"""


def seconds_between(earlier: str, later: str) -> str:
    """Elapsed seconds."""
    return f"((epoch_us({later}) - epoch_us({earlier})) / 1e6)"


def window_start(moment: str, length_seconds: int = 300) -> str:
    """The start, in epoch seconds, of the tumbling window that holds a moment."""
    return (
        f"(floor(epoch_us({moment}) / {length_seconds}e6)::BIGINT * {length_seconds})"
    )


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Haversine distance."""
    haversine = (
        f"sin(radians({lat_b} - {lat_a}) / 2) ^ 2 + cos(radians({lat_a})) * cos(radians({lat_b}))"
        f" * sin(radians({lon_b} - {lon_a}) / 2) ^ 2"
    )
    return f"(2 * 6371.0088 * asin(sqrt(if({haversine} > 1, 1, {haversine}))))"


def round_half_up(mean: str) -> str:
    """Two places, halves away from zero."""
    return f"if(isfinite({mean}), round(TRY_CAST({mean} AS DECIMAL(38, 9)), 2)::DOUBLE, {mean})"


def round_half_even(mean: str) -> str:
    """Two places, halves to even."""
    return f"if(isfinite({mean}), round_even(round({mean} * 100, 7), 0) / 100, {mean})"


def display_name(name: str) -> str:
    """A place's name as a city label."""
    return f"""CASE
        WHEN {name} IS NULL THEN 'Unknown Location'
        WHEN regexp_full_match({name}, '[[:ascii:]]*') THEN {name}
        ELSE printf('Region (%.1f, %.1f)', latitude, longitude) END"""


def as_time(text: str) -> str:
    """Text as a UTC instant, if it prints back as the same text."""
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    is_exact = (
        f"year({parsed}) > 0 AND strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text}"
    )
    return f"if({is_exact}, to_timestamp(epoch({parsed})), NULL)"


def as_double(text: str) -> str:
    """Text as a double."""
    form = r"(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *"
    return f"if(regexp_full_match({text}, '{form}'), TRY_CAST(trim({text}) AS DOUBLE), NULL)"


def as_integer(text: str, kind: str = "INTEGER") -> str:
    """Text as a whole number."""
    return rf"if(regexp_full_match({text}, ' *[+-]?\d+ *'), TRY_CAST(trim({text}) AS {kind}), NULL)"


# The ten typed columns of a reading, from a list of texts named "texts".
TYPED_READING = f"""
    {as_time("texts[1]")} AS event_time,
    texts[2] AS asset_id,
    {as_double("texts[3]")} AS latitude,
    {as_double("texts[4]")} AS longitude,
    texts[5] AS shipment_status,
    texts[6] AS traffic_status,
    {as_double("texts[7]")} AS waiting_time,
    {as_double("texts[8]")} AS asset_utilization,
    {as_integer("texts[9]")} AS logistics_delay,
    texts[10] AS logistics_delay_reason
"""

READING = """event_time, asset_id, latitude, longitude, shipment_status, traffic_status,
    waiting_time, asset_utilization, logistics_delay, logistics_delay_reason"""

HEADERS = """['Timestamp', 'Asset_ID', 'Latitude', 'Longitude', 'Shipment_Status', 'Traffic_Status',
    'Waiting_Time', 'Asset_Utilization', 'Logistics_Delay', 'Logistics_Delay_Reason']"""
