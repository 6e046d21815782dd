"""Replay the CSV export as JSON messages so that streaming jobs can run on historical data."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    from_json,
    get,
    size,
    struct,
    to_json,
    unix_millis,
    when,
)

from haulscope.functions.parsing import parse_timestamp
from haulscope.schemas import READING_HEADERS, TIME_FIELD, build_raw_schema
from haulscope.session import resolve_job_dir
from haulscope.sources.csv_export import data_rows, non_empty_field_text
from haulscope.sources.files import FileSystemClient
from haulscope.sources.tables import load, replace_table
from haulscope.sources.topic import set_sequential_mtimes

log = logging.getLogger(__name__)

# JSON key for any fields in a row beyond those named in the header.
EXTRA_FIELDS_KEY = "null"

_COMPLETE_MARKER = "_REPLAYED"


def encode_messages(
    csv_rows: DataFrame, headers: Sequence[str] = READING_HEADERS
) -> DataFrame:
    """Encode each CSV data row as a JSON message, using ``line_id`` as its offset.

    Fields keep their raw string values. ``event_time_ms`` is null if the timestamp is unparseable.
    """
    named_fields = [
        get("fields", index).alias(header) for index, header in enumerate(headers)
    ]
    extra_fields = F.slice("fields", len(headers) + 1, size("fields")).alias(
        EXTRA_FIELDS_KEY
    )
    json_options = {"ignoreNullFields": "false"}
    payload = when(
        size("fields") > len(headers),
        to_json(struct(*named_fields, extra_fields), json_options),
    ).otherwise(to_json(struct(*named_fields), json_options))
    return csv_rows.select(
        col("line_id").alias("msg_offset"),
        current_timestamp().alias("arrived_at"),
        payload.alias("payload"),
        unix_millis(parse_timestamp(non_empty_field_text(TIME_FIELD, headers))).alias(
            "event_time_ms"
        ),
    )


def topic_folder(out_dir: str) -> str:
    """Return the directory under ``out_dir`` that holds the replayed messages."""
    return f"{out_dir.rstrip('/')}/topic"


def run_replay(
    lines: DataFrame, out_dir: str, headers: Sequence[str] = READING_HEADERS
) -> DataFrame:
    """Overwrite the :func:`topic_folder` with messages encoded from ``lines`` and return them.

    Each file holds one offset range. The streaming file source orders files by modification time,
    so mtimes are set in offset order. Where they cannot be set, as on S3, consume the replay in a
    single batch.
    """
    destination = topic_folder(out_dir)
    sorted_lines = lines.select("line_id", "line_no", "raw_line").orderBy("line_id")
    metrics = Observation()
    messages = encode_messages(data_rows(sorted_lines), headers).observe(
        metrics, count("*").alias("all"), count("event_time_ms").alias("timed")
    )
    stored = replace_table(messages, destination)

    fs = FileSystemClient(lines.sparkSession)
    set_sequential_mtimes(fs, destination)
    fs.write_text(f"{destination}/{_COMPLETE_MARKER}", "")

    log.info("Sent %d messages to %s", metrics.get["all"], destination)
    if null_time_count := metrics.get["all"] - metrics.get["timed"]:
        log.warning(
            "%d rows have no readable time; their event_time_ms is null",
            null_time_count,
        )
    return stored


def is_replayed(spark: SparkSession, out_dir: str) -> bool:
    """Return whether a replay into ``out_dir`` has completed."""
    return FileSystemClient(spark).exists(f"{topic_folder(out_dir)}/{_COMPLETE_MARKER}")


def csv_replay_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the CSV export into a topic directory, then read back and parse its messages."""
    lines = load(spark, data_dir, "telemetry_csv")
    messages = run_replay(lines, resolve_job_dir(spark, out_dir))
    body_schema = build_raw_schema(
        ["Asset_ID", "Waiting_Time", "Logistics_Delay_Reason"]
    )
    return messages.withColumn("body", from_json("payload", body_schema)).select(
        col("msg_offset").alias("line_id"),
        "event_time_ms",
        "payload",
        col("body.Asset_ID").alias("asset_id"),
        col("body.Waiting_Time").alias("waiting_time"),
        col("body.Logistics_Delay_Reason").alias("logistics_delay_reason"),
    )
