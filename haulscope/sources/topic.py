"""Message sources for the telemetry topic, and decoding of messages into typed records.

A message has a unique ``msg_offset``, an ``arrived_at`` timestamp and a JSON ``payload``. Jobs
expect micro-batches in arrival order, and sort any topic that cannot guarantee this. Order within
a batch does not matter.
"""

import time
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    current_timestamp,
    get_json_object,
    greatest,
    least,
    lit,
    shiftleft,
    timestamp_micros,
    when,
)

from haulscope.functions.parsing import parse_as
from haulscope.operators.strict_json import is_json_value, number_text, with_json_object
from haulscope.schemas import MESSAGE_SCHEMA, READING_FIELDS, Field
from haulscope.sources.files import FileSystemClient

# Kafka offsets are per partition, so the partition ID is packed into these low bits of msg_offset.
_PARTITION_BITS = 16

MESSAGES_PER_CHUNK = 10_000_000
_MESSAGES_PER_FILE = 1_000_000


class Topic(Protocol):
    """A source of messages."""

    @property
    def needs_sorting(self) -> bool:
        """Whether its micro-batches could be out of arrival order, even if all is well."""

    @property
    def max_files_per_batch(self) -> int | None:
        """The maximum number of sorted message files per micro-batch."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a stream of ``MESSAGE_SCHEMA`` plus ``origin``, the source file or partition."""

    def files_for(self, backlog_df: DataFrame) -> int:
        """Return the number of sorted files to write for a batch from :meth:`stream`."""

    def arriving_after(self, backlog_df: DataFrame, watermark_micros: int) -> DataFrame:
        """Adjust a batch's arrival times if needed, given the high watermark of earlier batches."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, whose time ranges may overlap.

    If they do not overlap and their modification times follow arrival order, ``is_sorted`` lets a
    job with a batch limit skip sorting. Sorting preserves the file count, but ``min_sorted_files``
    can raise it so that a few large files still produce small batches.
    """

    path: str
    max_files_per_batch: int | None = None
    is_sorted: bool = False
    min_sorted_files: int = 1

    @property
    def needs_sorting(self) -> bool:
        return bool(self.max_files_per_batch) and not self.is_sorted

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if self.max_files_per_batch and self.is_sorted:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        # A literal path must be a directory, whereas a glob pattern also matches a single file.
        parent, sep, name = self.path.rstrip("/").rpartition("/")
        messages_df = reader.parquet(f"{parent}{sep}{{{name}}}")
        return messages_df.withColumn("origin", col("_metadata.file_path"))

    def files_for(self, backlog_df: DataFrame) -> int:
        file_count = backlog_df.select("origin").distinct().count()
        return max(file_count, self.min_sorted_files) if file_count else 0

    def arriving_after(self, backlog_df: DataFrame, watermark_micros: int) -> DataFrame:
        """Return the batch unchanged, since stored arrival times are authoritative."""
        return backlog_df


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` connector on the classpath.

    ``starting_offsets`` applies only to a job's first run; restarts resume from the checkpoint. All
    partitions are read to their latest offsets and merged by record timestamp before the batch
    limit applies.
    """

    servers: str
    name: str
    starting_offsets: str = "latest"
    max_messages_per_batch: int | None = None

    needs_sorting = True

    @property
    def max_files_per_batch(self) -> int | None:
        limit = self.max_messages_per_batch
        return max(1, limit // _MESSAGES_PER_FILE) if limit else None

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.readStream.format("kafka").options(**self.source_options()).load()
        )

    def files_for(self, backlog_df: DataFrame) -> int:
        messages_per_file = min(
            self.max_messages_per_batch or _MESSAGES_PER_FILE, _MESSAGES_PER_FILE
        )
        return ceil(backlog_df.count() / messages_per_file)

    def arriving_after(self, backlog_df: DataFrame, watermark_micros: int) -> DataFrame:
        """Clamp the arrival time of late records to just after the high watermark."""
        min_arrival_time = timestamp_micros(lit(watermark_micros + 1))
        return backlog_df.withColumn(
            "arrived_at", greatest("arrived_at", min_arrival_time)
        )

    def source_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "groupIdPrefix": "haulscope",
        }

    def send(self, messages_df: DataFrame) -> None:
        """Publish a stored table of messages to Kafka, preserving per-asset order."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        for chunk_df in iter_offset_chunks(messages_df):
            to_kafka(chunk_df).write.format("kafka").options(**options).save()


def set_sequential_mtimes(fs: FileSystemClient, directory: str) -> None:
    """Set modification times so a file stream, which orders by them, reads part files by number."""
    now_millis = int(time.time() * 1000)
    part_files = [name for name in fs.names_in(directory) if name.startswith("part-")]
    for age_millis, name in enumerate(
        sorted(part_files, key=lambda n: (len(n), n), reverse=True)
    ):
        fs.set_modified(f"{directory}/{name}", now_millis - age_millis)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages. Arrival is the record timestamp, capped at now."""
    return kafka_df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("msg_offset"),
        least("timestamp", current_timestamp()).alias("arrived_at"),
        col("value").cast("string").alias("payload"),
        col("partition").cast("string").alias("origin"),
    )


def iter_offset_chunks(
    messages_df: DataFrame, chunk_size: int = MESSAGES_PER_CHUNK
) -> Iterator[DataFrame]:
    """Yield all messages in ascending ranges of ``chunk_size`` offsets, skipping gaps."""
    offset = col("msg_offset")
    remaining_df = messages_df
    while (start_offset := remaining_df.agg(F.min(offset)).first()[0]) is not None:
        yield messages_df.filter(
            offset.between(start_offset, start_offset + chunk_size - 1)
        )
        remaining_df = messages_df.filter(offset >= start_offset + chunk_size)


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink, keyed by asset.

    Kafka guarantees order only per key and producer, so all of an asset's messages go through one
    task. Pass one chunk from :func:`iter_offset_chunks` at a time to keep that task small.
    """
    return (
        messages_df.withColumn("key", get_json_object("payload", "$.Asset_ID"))
        .repartition("key")
        .sortWithinPartitions("msg_offset")
        .select("key", col("payload").alias("value"))
    )


def decode_messages(messages_df: DataFrame, *columns: str) -> DataFrame:
    """Add ``asset_id`` and the requested reading columns (all ten by default) from the payload.

    Requesting only the columns a job needs avoids much of the parsing. A message is valid if it is
    a single JSON object with an Asset_ID, so ``asset_id`` is null if and only if it is invalid.
    """
    selected_columns = {"asset_id", *columns}
    fields = [
        field
        for field in READING_FIELDS
        if not columns or field.column in selected_columns
    ]

    def parse_field(field: Field) -> Column:
        raw_value = col(f"body.{field.header}")
        if field.type == "double":
            raw_value = number_text(raw_value, col("payload"))
        return parse_as(raw_value, field.type).alias(field.column)

    parsed_df = with_json_object(
        messages_df, "payload", (field.header for field in fields), "body"
    )
    return parsed_df.select(
        "msg_offset", "arrived_at", "payload", *map(parse_field, fields)
    )


def decode_records(messages_df: DataFrame, *columns: str) -> DataFrame:
    """Decode valid messages into typed readings with their ``msg_offset`` and ``arrived_at``."""
    return (
        decode_messages(messages_df, *columns)
        .filter("asset_id IS NOT NULL")
        .drop("payload")
    )


def dead_letters(messages_df: DataFrame) -> DataFrame:
    """Return exactly the messages that :func:`decode_records` rejects, each with a ``reason``."""
    reason = (
        when(col("body").isNotNull(), "no_asset")
        .when(
            col("payload").isNull() | (btrim("payload", lit(" \t\r\n")) == ""), "empty"
        )
        .when(is_json_value("payload"), "not_object")
        .otherwise("bad_json")
    )
    return (
        with_json_object(messages_df, "payload", ["Asset_ID"], "body")
        .filter("body.Asset_ID IS NULL")
        .select("msg_offset", "arrived_at", "payload", reason.alias("reason"))
    )
