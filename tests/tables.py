"""Builders for small input tables."""

import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from haulscope.schemas import READING_HEADERS, TABLE_SCHEMAS

START = datetime(2024, 3, 4, 8, tzinfo=UTC)
HEADER = ",".join(READING_HEADERS)

STUCK_READING_FIELDS = {"traffic_status": "Heavy", "shipment_status": "In Transit"}
STUCK_PAYLOAD_FIELDS = {"Traffic_Status": "Heavy", "Shipment_Status": "In Transit"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after ``START``."""
    return START + timedelta(minutes=minutes)


def format_tracker_timestamp(timestamp: datetime) -> str:
    """Return a timestamp as a string in the format trackers use."""
    return timestamp.strftime("%Y-%m-%d %H:%M:%S")


def make_message(minute: float, asset: str | None = "Van_1", **fields: object) -> dict:
    """Build a topic row arriving at the given minute. Event time defaults to arrival time."""
    payload = {
        "Timestamp": format_tracker_timestamp(at(minute)),
        "Asset_ID": asset,
        **fields,
    }
    return {"arrived_at": at(minute), "payload": json.dumps(payload)}


def make_export_lines(**files: list[str]) -> list[dict]:
    """Build one row per CSV line from the given data lines, prepending a header to each file."""
    return [
        {"file_name": f"{name}.csv", "line_no": line_no, "raw_line": line}
        for name, lines in files.items()
        for line_no, line in enumerate([HEADER, *lines], start=1)
    ]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow input table. IDs default to the 1-based row number, other columns to null."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema((column, _ARROW_TYPES[sql_type]) for column, sql_type in columns)
    rows_with_ids = [
        {schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


class GrowingTopic:
    """A directory-backed topic that appends one Parquet file per call to :meth:`send`."""

    def __init__(self, topic_dir: Path):
        topic_dir.mkdir(parents=True)
        self.path = str(topic_dir)
        self._files = 0
        self._messages = 0

    def send(self, rows: list[dict]) -> None:
        self._files += 1
        rows_with_offsets = [
            {"msg_offset": n, **row} for n, row in enumerate(rows, self._messages + 1)
        ]
        self._messages += len(rows)
        file_path = f"{self.path}/{self._files}.parquet"
        pq.write_table(
            make_arrow_table("telemetry_topic", rows_with_offsets), file_path
        )
        os.utime(file_path, (START.timestamp() + self._files,) * 2)
