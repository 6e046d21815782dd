"""Streaming job runner: input sources, output directory layout, and exactly-once sinks.

A job stores its tables and checkpoints in one directory and resumes from them when restarted with
the same directory. By default it processes all available messages and then stops; with a trigger
interval it runs continuously.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from types import TracebackType
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructField, StructType

from haulscope.session import cached, resolve_job_dir, overridden
from haulscope.sources.batches import BatchTable
from haulscope.sources.files import FileSystemClient
from haulscope.sources.snapshots import SnapshotTable
from haulscope.sources.tables import table_path
from haulscope.sources.topic import FolderTopic, Topic, decode_records
from haulscope.streaming.arrivals import (
    ArrivalCheckpoint,
    TopicSpool,
    select_arrival_bounds,
)

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

# Snapshot table version that precedes the first micro-batch.
INITIAL_VERSION = -1

# Merge sessions within each partition first, so a hot key does not shuffle all its records.
_QUERY_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

_POLL_SECONDS = 1


@dataclass(frozen=True)
class Feed:
    """Source topic, trigger interval and run duration for a streaming job.

    ``topic`` defaults to telemetry_topic in the data directory. Setting ``interval``, such as
    "10 seconds", runs the job until it is interrupted or ``run_seconds`` have elapsed.
    """

    topic: Topic | None = None
    interval: str | None = None
    run_seconds: float | None = None


# Process all messages currently available in the default topic, then stop.
CATCH_UP_FEED = Feed()


class StreamJob:
    """Context manager that runs a job's streaming queries and awaits their termination on exit.

    If one query fails, the others are stopped and its error is raised. Ctrl-C stops gracefully.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None, feed: Feed
    ):
        self.spark = spark
        self.feed = feed
        self._folder = resolve_job_dir(spark, out_dir)
        self._topic = feed.topic or FolderTopic(table_path(data_dir, "telemetry_topic"))
        self._queries: dict[str, StreamingQuery] = {}
        self._after_stop: list[Callable[[], None]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self,
        exc_type: type[BaseException] | None,
        exc_value: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        try:
            if exc_value is None:
                self._wait()
        except KeyboardInterrupt:
            log.info("Interrupted; publishing what is still open")
        finally:
            for query in self._queries.values():
                query.stop()
        if exc_value is None:
            for callback in self._after_stop:
                callback()

    def messages(self) -> DataFrame:
        """Return the topic's raw messages as a streaming DataFrame."""
        return self._messages

    def records(self, *columns: str) -> DataFrame:
        """Decode valid messages into a stream of readings with the given columns (default: all)."""
        return decode_records(self.messages(), *columns)

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the job directory."""
        return f"{self._folder}/{name}"

    def next_batch(self, name: str) -> int:
        """Return the ID of a query's first uncommitted micro-batch, which may still change."""
        commits = FileSystemClient(self.spark).names_in(
            f"{self._checkpoint(name)}/commits"
        )
        return max((int(entry) + 1 for entry in commits if entry.isdigit()), default=0)

    def from_first_start(self, name: str, factory: Callable[[], str]) -> str:
        """Return a persisted string, creating it with ``factory`` on the job's first run."""
        fs = FileSystemClient(self.spark)
        path = self.path(f"first_start/{name}")
        if not fs.exists(path):
            fs.publish_text(path, factory())
        return fs.read_text(path)

    def first_time_setting(self, name: str, timestamp: datetime) -> datetime:
        """Return the timestamp persisted on the job's first run; restarts cannot change it."""
        return datetime.fromisoformat(self.from_first_start(name, timestamp.isoformat))

    def table(self, name: str, schema: str) -> BatchTable:
        """Return a table in the job directory that micro-batches append to."""
        return BatchTable(self.spark, self.path(name), schema)

    def snapshot(self, name: str, schema: str) -> SnapshotTable:
        """Return a snapshot table in the job directory that micro-batches rewrite."""
        return SnapshotTable(self.spark, self.path(name), schema)

    def append(self, df: DataFrame, name: str) -> Callable[[], DataFrame]:
        """Append a stream to a Parquet file sink and return a function that reads the output."""
        self._start(
            df.writeStream.format("parquet").option("path", self.path(name)), name
        )
        return lambda: self.spark.read.schema(df.schema).parquet(self.path(name))

    def each_batch(
        self, df: DataFrame, name: str, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Run ``handler`` on each micro-batch. It must be idempotent, as batches can be retried."""
        self._start(df.writeStream.outputMode(mode).foreachBatch(handler), name)

    def each_batch_in_order(
        self, df: DataFrame, name: str, handler: BatchHandler
    ) -> None:
        """Like :meth:`each_batch`, but cache each batch and validate its arrival order first."""
        arrival_checkpoint = self._arrival_order(name)

        def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                arrival_checkpoint.admit(batch_df, batch_id)
                handler(batch_df, batch_id)

        self.each_batch(df, name, validate_and_process)

    def keep_up(
        self,
        df: DataFrame,
        name: str,
        table: SnapshotTable,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        mode: str = "append",
    ) -> None:
        """Replace ``table`` with ``merge(previous_snapshot, batch_df)`` once per micro-batch."""

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.write(merge(table.read(before=batch_id), batch_df), batch_id)

        self.each_batch(df, name, merge_batch, mode)

    def publish_windows(
        self,
        totals: DataFrame,
        name: str,
        publish: BatchHandler,
        own_clock: bool = False,
    ) -> None:
        """Publish a watermarked aggregation's windows as they close and flush the rest on shutdown.

        Windows still open at shutdown are read from the state store and published under the next
        micro-batch ID. That batch overwrites them when the job resumes, so the table is complete
        whenever the job is stopped and never contains duplicate windows.

        ``publish`` receives the columns of ``totals`` plus ``closed``. Each aggregate's state must
        equal its result, as with count, sum, min or max.

        A watermark silently drops late data, so each batch's arrival time bounds are unioned with
        the windows and validated first. Processing-time windows (``own_clock``) skip this check.
        """
        arrival_checkpoint = self._arrival_order(name)

        def publish_closed_windows(windows: DataFrame, batch_id: int) -> None:
            publish(windows.withColumn("closed", lit(True)), batch_id)

        def validate_and_publish(batch_df: DataFrame, batch_id: int) -> None:
            is_bound = col("arrived_at").isNotNull()
            with cached(batch_df):
                arrival_checkpoint.admit(
                    batch_df.filter(is_bound).withColumn("msg_offset", lit(0)), batch_id
                )
                publish_closed_windows(
                    batch_df.filter(~is_bound).drop("arrived_at"), batch_id
                )

        def publish_open_windows() -> None:
            if next_batch_id := self.next_batch(name):
                reader = self.spark.read.format("statestore").option(
                    "batchId", next_batch_id - 1
                )
                windows = _flatten_state(
                    reader.load(self._checkpoint(name)), totals.schema
                )
                publish(windows.withColumn("closed", lit(False)), next_batch_id)

        if own_clock:
            self.each_batch(totals, name, publish_closed_windows)
        else:
            totals_with_bounds = totals.unionByName(
                select_arrival_bounds(self._messages), allowMissingColumns=True
            )
            self.each_batch(totals_with_bounds, name, validate_and_publish)
        self._after_stop.append(publish_open_windows)

    @cached_property
    def _messages(self) -> DataFrame:
        """Stream from the topic or its sorted spool. Checkpoints cannot switch between the two."""
        topic = self._topic
        requested_source = "spool" if topic.needs_sorting else "topic"
        if self.from_first_start("source", lambda: requested_source) == "spool":
            spool = TopicSpool(self.spark, self.path("spool"), topic)
            self.each_batch(topic.stream(self.spark), "spool", spool.add)
            if not self.feed.interval:
                self._queries["spool"].awaitTermination()
            topic = spool.topic
        elif topic.needs_sorting:
            raise ValueError("A batch limit must be given from a job's first start on.")
        return topic.stream(self.spark).drop("origin")

    def _arrival_order(self, name: str) -> ArrivalCheckpoint:
        return ArrivalCheckpoint(self.spark, self.path(f"state/last_arrival/{name}"))

    def _checkpoint(self, name: str) -> str:
        return self.path(f"checkpoints/{name}")

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        if self.feed.interval:
            writer = writer.trigger(processingTime=self.feed.interval)
        else:
            writer = writer.trigger(availableNow=True)
        with overridden(self.spark, _QUERY_SETTINGS):
            query = writer.option("checkpointLocation", self._checkpoint(name)).start()
        self._queries[name] = query

    def _wait(self) -> None:
        deadline = time.monotonic() + (self.feed.run_seconds or float("inf"))
        active_queries = dict(self._queries)
        last_logged_batch = {}
        while active_queries and time.monotonic() < deadline:
            for name, query in list(active_queries.items()):
                if query.awaitTermination(_POLL_SECONDS):
                    del active_queries[name]
                for progress in _progress_after(query, last_logged_batch.get(name, -1)):
                    _log_progress(name, progress)
                    last_logged_batch[name] = progress.batchId


def _flatten_state(state: DataFrame, schema: StructType) -> DataFrame:
    """Flatten state store rows into ``schema``, mapping value fields to its trailing columns."""
    value_types = [field.dataType for field in state.schema["value"].dataType]
    key_names = schema.names[: -len(value_types)]
    value_names = schema.names[-len(value_types) :]
    value_schema = StructType(list(map(StructField, value_names, value_types)))
    return state.select("key", col("value").cast(value_schema).alias("value")).select(
        *(f"key.{name}" for name in key_names), "value.*"
    )


def _progress_after(
    query: StreamingQuery, batch_id: int
) -> list[StreamingQueryProgress]:
    """Return progress after ``batch_id``, skipping idle updates, which use the next batch's ID."""

    def is_new(progress: StreamingQueryProgress | None) -> bool:
        return (
            bool(progress)
            and progress.batchId > batch_id
            and "addBatch" in progress.durationMs
        )

    return (
        list(filter(is_new, query.recentProgress)) if is_new(query.lastProgress) else []
    )


def _log_progress(name: str, progress: StreamingQueryProgress) -> None:
    if progress.numInputRows:
        row_count = progress.numInputRows
        duration_ms = progress.batchDuration
        log.info(
            "%s: batch %d read %d rows in %d ms",
            name,
            progress.batchId,
            row_count,
            duration_ms,
        )
