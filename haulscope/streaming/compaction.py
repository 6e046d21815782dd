"""Long-running monitor that compacts the small files written by its micro-batches."""

import logging
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from haulscope.session import run_concurrently
from haulscope.sources.batches import TARGET_FILE_BYTES, BatchTable
from haulscope.sources.tables import load, table_path
from haulscope.sources.topic import FolderTopic
from haulscope.streaming.job import CATCH_UP_FEED, Feed, StreamJob
from haulscope.streaming.monitor import MonitorTables, start_monitor

log = logging.getLogger(__name__)

# Number of micro-batches used to process the stored topic when the feed specifies no topic.
_MIN_SORTED_BATCHES = 9

_OUTPUT_COLUMNS = ("asset_id", "msg_offset", "window_end_ms", "avg_wait", "n")


class CompactingTable(BatchTable):
    """A streaming output table that compacts its committed data once per ``every`` batches."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, every: int, target_bytes: int
    ):
        super().__init__(spark, path, schema)
        self._every = every
        self._target_bytes = target_bytes

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, first compacting earlier batches if compaction is due."""
        if batch_id % self._every == 0:
            self.compact(self._target_bytes)
        super().write(df, batch_id)


def compact_table(
    spark: SparkSession, table_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact a streaming output table of any schema and return the obsolete directories.

    Nothing is deleted. Until the returned directories are removed, read the table with
    :class:`BatchTable`, since a plain Parquet reader would return duplicate rows.
    """
    df = spark.read.options(mergeSchema=True, recursiveFileLookup=True).parquet(
        table_dir
    )
    table = BatchTable(spark, table_dir.rstrip("/"), df.schema)
    table.compact(target_bytes)
    return table.obsolete()


def stream_output_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
    every: int = 5,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Monitor the topic, compacting the output tables periodically and on shutdown.

    Returns every stored row, with its table's file count before and after the final compaction.
    The job deletes the obsolete directories it wrote itself, and logs those from earlier runs.
    """
    feed = Feed(
        feed.topic or _create_batched_topic(spark, data_dir),
        feed.interval,
        feed.run_seconds,
    )
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        tables = MonitorTables.made_by(
            lambda name, schema: CompactingTable(
                spark, job.path(name), schema, every, target_bytes
            )
        )
        start_monitor(job, tables)

    def compact_and_read(
        table_name: str, table: BatchTable, query_name: str
    ) -> DataFrame:
        files_before = table.file_count()
        table.compact(target_bytes, before=job.next_batch(query_name))
        if obsolete := table.obsolete():
            log.warning(
                "These folders are merged and should be removed: %s", " ".join(obsolete)
            )
        return table.read().select(
            "*",
            lit(table_name).alias("stored_table"),
            lit(files_before).cast("long").alias("files_before"),
            lit(table.file_count()).cast("long").alias("files_after"),
        )

    table_dfs = run_concurrently(
        spark,
        lambda: compact_and_read("alerts", tables.alerts, "alerts"),
        lambda: compact_and_read("windows", tables.windows, "wait_windows"),
        lambda: compact_and_read("rejected", tables.rejected, "alerts"),
    )
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), table_dfs
    )
    content = coalesce("message", "payload").alias("content")
    return combined.select(
        "stored_table", *_OUTPUT_COLUMNS, content, "files_before", "files_after"
    )


def _create_batched_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    num_files = len(load(spark, data_dir, "telemetry_topic").inputFiles())
    files_per_batch = max(1, ceil(num_files / _MIN_SORTED_BATCHES))
    path = table_path(data_dir, "telemetry_topic")
    return FolderTopic(
        path, files_per_batch, min_sorted_files=files_per_batch * _MIN_SORTED_BATCHES
    )
