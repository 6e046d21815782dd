"""Keep micro-batches in arrival order, which alerts and windows depend on.

A backlog's files or partitions overlap in time, so splitting it by file or offset would deliver
messages out of order. :class:`TopicSpool` sorts the backlog first. If a batch is still out of
order, :class:`ArrivalCheckpoint` fails it before any of its output is written.
"""

import json
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, timestamp_micros, unix_micros

from haulscope.sources.files import FileSystemClient
from haulscope.sources.topic import FolderTopic, Topic, set_sequential_mtimes


class ArrivalCheckpoint:
    """Persists a query's latest arrival position across restarts.

    Writes alternate between two files, so a retried batch can still read the previous batch's value.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str):
        self._files = FileSystemClient(spark)
        self._folder = checkpoint_dir

    def before(self, batch_id: int) -> list[int]:
        """Return the arrival time (microseconds) and offset of the last earlier message, if any."""
        path = self._path(batch_id - 1)
        return (
            json.loads(self._files.read_text(path)) if self._files.exists(path) else []
        )

    def admit(self, messages: DataFrame, batch_id: int) -> None:
        """Checkpoint the batch's last arrival, or raise if a message precedes an earlier batch's."""
        position = array(unix_micros("arrived_at"), "msg_offset")
        first, last = messages.agg(F.min(position), F.max(position)).first()
        previous_position = self.before(batch_id)
        if first and first < previous_position:
            raise RuntimeError(
                f"Batch {batch_id} is out of arrival order, so its results would be wrong. Nothing "
                "of it was written. Run the job into a new folder to take in the late messages."
            )
        self._files.write_text(
            self._path(batch_id), json.dumps(last or previous_position)
        )

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/{batch_id % 2}"


def select_arrival_bounds(messages: DataFrame) -> DataFrame:
    """Reduce each micro-batch to a few rows that include its minimum and maximum ``arrived_at``.

    A regular aggregation would work in a batch job, but on a stream it would span all micro-batches.
    """

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"micros": list(pc.min_max(batch["micros"]).as_py().values())}
            )

    arrival_times = messages.select(unix_micros("arrived_at").alias("micros")).dropna()
    return arrival_times.mapInArrow(compute_bounds, "micros long").select(
        timestamp_micros("micros").alias("arrived_at")
    )


class TopicSpool:
    """A per-job copy of a topic, stored as files range-partitioned by arrival order."""

    def __init__(self, spark: SparkSession, spool_dir: str, source: Topic):
        self._files = FileSystemClient(spark)
        self._folder = spool_dir
        self._source = source
        self._order = ArrivalCheckpoint(spark, f"{spool_dir}/last_arrival")
        self._files.create_folder(f"{spool_dir}/sorted")
        self.topic = FolderTopic(
            f"{spool_dir}/sorted/*", source.max_files_per_batch, is_sorted=True
        )

    def add(self, backlog: DataFrame, batch_id: int) -> None:
        """Sort the source's entire backlog and publish it to readers with a single rename."""
        target_dir = f"{self._folder}/sorted/{batch_id}"
        staging_dir = f"{self._folder}/draft-{uuid4().hex}"
        if self._files.exists(target_dir):
            return
        if previous_position := self._order.before(batch_id):
            backlog = self._source.arriving_after(backlog, previous_position[0])
        self._order.admit(backlog, batch_id)
        if num_files := self._source.files_for(backlog):
            partitioned = backlog.drop("origin").repartitionByRange(
                num_files, "arrived_at", "msg_offset"
            )
            partitioned.write.option("maxRecordsPerFile", 0).parquet(staging_dir)
            set_sequential_mtimes(self._files, staging_dir)
            self._files.rename(staging_dir, target_dir)
