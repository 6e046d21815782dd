"""Materialize intermediate results so a long job can free disk and memory it no longer needs."""

from contextlib import AbstractContextManager
from typing import Self

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from haulscope.session import resolve_job_dir, overridden
from haulscope.sources.files import OwnedDirCleaner

_MAX_BATCH_BYTES = str(4 * 1024 * 1024)
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_STEP_SETTINGS = {
    # Otherwise shuffle files remain on disk until their plan is garbage collected.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    _BATCH_BYTES_KEY: _MAX_BATCH_BYTES,
}

# Keep row groups small: a row may hold a megabyte, and a reader loads thousands of rows at once
# if they are in the same row group.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Hashes and shuffle blocks do not repeat, so a dictionary would be built and then discarded.
    "parquet.enable.dictionary": "false",
    "parquet.block.size": _MAX_BATCH_BYTES,
    "parquet.page.size.row.check.min": "1",
}


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which every action deletes its shuffle files on completion."""
    return overridden(spark, _STEP_SETTINGS)


def narrow_row_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Like :func:`shuffle_cleanup`, for actions that pass only a few numbers per row to Python.

    The Arrow batch row limit is enough for these. A byte limit forces a size check after every row.
    """
    return overridden(spark, _STEP_SETTINGS | {_BATCH_BYTES_KEY: str(2**31 - 1)})


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a new table in shared storage and clean up its shuffle files."""
    return _materialize(rows, resolve_job_dir(rows.sparkSession))


class ScratchSpace:
    """Context manager for temporary tables and broadcasts. Each table gets its own directory."""

    def __init__(self, spark: SparkSession):
        self._own = OwnedDirCleaner(spark)
        self._folders = []
        self._context = spark.sparkContext
        self._broadcasts = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for path in self._folders:
            self._own.remove_if_own(path)
        for broadcast in self._broadcasts:
            broadcast.destroy()

    def broadcast(self, value: object) -> Broadcast:
        """Broadcast ``value``. Results that use it must be materialized before the context exits."""
        self._broadcasts.append(self._context.broadcast(value))
        return self._broadcasts[-1]

    def stored(self, rows: DataFrame) -> DataFrame:
        """Like :func:`stored`, but the table is deleted when the context exits."""
        path = resolve_job_dir(rows.sparkSession)
        self._folders.append(path)
        with self._own.creating(path):
            return _materialize(rows, path)


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    with shuffle_cleanup(rows.sparkSession):
        rows.write.options(**_FILE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
