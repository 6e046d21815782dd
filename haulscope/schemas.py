"""Explicit schemas for all inputs. No job infers a schema unless that is its purpose."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql.types import StringType, StructField, StructType


class Field(NamedTuple):
    """A reading field: its source name (CSV header or JSON key), column name and data type."""

    header: str
    column: str
    type: str


TIME_FIELD = Field("Timestamp", "event_time", "timestamp")

# The ten fields that a tracker sends, in the order of the CSV export.
READING_FIELDS = (
    TIME_FIELD,
    Field("Asset_ID", "asset_id", "string"),
    Field("Latitude", "latitude", "double"),
    Field("Longitude", "longitude", "double"),
    Field("Shipment_Status", "shipment_status", "string"),
    Field("Traffic_Status", "traffic_status", "string"),
    Field("Waiting_Time", "waiting_time", "double"),
    Field("Asset_Utilization", "asset_utilization", "double"),
    Field("Logistics_Delay", "logistics_delay", "int"),
    Field("Logistics_Delay_Reason", "logistics_delay_reason", "string"),
)
READING_HEADERS = tuple(field.header for field in READING_FIELDS)
READING_COLUMNS = tuple(field.column for field in READING_FIELDS)
READING_SCHEMA = ", ".join(f"{field.column} {field.type}" for field in READING_FIELDS)

MESSAGE_SCHEMA = "msg_offset bigint, arrived_at timestamp, payload string"

TABLE_SCHEMAS = {
    "telemetry": (
        "reading_id bigint, event_time timestamp, asset_id string, latitude double, "
        "longitude double, shipment_status string, traffic_status string, waiting_time int, "
        "asset_utilization double, logistics_delay int, logistics_delay_reason string"
    ),
    "telemetry_csv": "line_id bigint, file_name string, line_no bigint, raw_line string",
    "telemetry_topic": MESSAGE_SCHEMA,
    "places": (
        "place_id bigint, plat double, plon double, "
        "city string, town string, village string, county string"
    ),
    "geocoder_replies": (
        "request_id bigint, requested_at timestamp, latitude double, longitude double, "
        "http_status int, reply_body string"
    ),
}


def build_raw_schema(headers: Iterable[str] = READING_HEADERS) -> StructType:
    """Build an all-string schema for raw CSV rows or JSON messages."""
    return StructType([StructField(header, StringType()) for header in headers])
