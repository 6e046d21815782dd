"""A Parquet table with one numbered directory per load or micro-batch.

Small directories can be compacted into one named after its batch range, such as ``batch=0-359``.
As soon as that directory exists, it supersedes all directories within its range.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulscope.sources.files import FileSystemClient, OwnedDirCleaner
from haulscope.sources.tables import create_empty_df

TARGET_FILE_BYTES = 128 * 1024 * 1024

_BATCH_DIR_PATTERN = re.compile(r"batch=(-?\d+)(?:-(\d+))?")


def batch_path(path: str, batch_id: int) -> str:
    """Return the directory for one batch of the table at ``path``."""
    return f"{path}/batch={batch_id}"


@dataclass(frozen=True)
class _BatchDir:
    path: str
    first: int
    last: int
    is_merged: bool


class BatchTable:
    """A table with exactly-once appends: a retried batch overwrites its own directory."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._own = OwnedDirCleaner(spark)
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batch_ids(self) -> set[int]:
        """Return the IDs of all stored batches."""
        return {
            batch_id for d in self._current() for batch_id in range(d.first, d.last + 1)
        }

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write or overwrite one batch with ``df``. Compacted batches are immutable."""
        path = batch_path(self._path, batch_id)
        with self._own.creating(path):
            df.select(self._schema.names).write.mode("overwrite").parquet(path)

    def read_only(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, which must not be compacted, without listing other batches."""
        return self._read([batch_path(self._path, batch_id) for batch_id in batch_ids])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID below ``before``."""
        batch_dirs = [d for d in self._current() if before is None or d.first < before]
        if before is not None and batch_dirs and batch_dirs[-1].last >= before:
            raise ValueError(f"Batch {before} has been merged with earlier ones.")
        return self._read([d.path for d in batch_dirs])

    def file_count(self) -> int:
        """Return the number of data files that :meth:`read` opens."""
        return sum(len(self._files.data_sizes(d.path)) for d in self._current())

    def compact(
        self, target_bytes: int = TARGET_FILE_BYTES, before: int | None = None
    ) -> None:
        """Compact adjacent directories of small files into files of about ``target_bytes``.

        Only batches below ``before`` are eligible; by default all but the latest, which a restart
        may rewrite. Output is committed by rename, so an interruption never changes any rows.
        Superseded directories are deleted if this instance created them; otherwise they are
        reported by :meth:`obsolete`.
        """
        active_dirs = self._current()
        eligible_dirs = (
            active_dirs[:-1]
            if before is None
            else [d for d in active_dirs if d.last < before]
        )
        file_sizes = {d: self._files.data_sizes(d.path) for d in eligible_dirs}

        def has_small_files(batch_dir: _BatchDir) -> bool:
            return 2 * sum(file_sizes[batch_dir]) <= target_bytes * len(
                file_sizes[batch_dir]
            )

        for is_small, group in groupby(eligible_dirs, has_small_files):
            dirs = list(group)
            if is_small and (
                len(dirs) > 1
                or (len(file_sizes[dirs[0]]) > 1 and not dirs[0].is_merged)
            ):
                self._merge(
                    dirs, ceil(sum(sum(file_sizes[d]) for d in dirs) / target_bytes)
                )
        for path in self.obsolete():
            self._own.remove_if_own(path)

    def obsolete(self) -> list[str]:
        """List the directories superseded by compaction, which their owner may delete."""
        return sorted(d.path for d in set(self._folders()) - set(self._current()))

    def _merge(self, batch_dirs: list[_BatchDir], file_count: int) -> None:
        staging_path = f"{self._path}/_draft-{uuid4().hex}"
        compacted_path = (
            f"{batch_path(self._path, batch_dirs[0].first)}-{batch_dirs[-1].last}"
        )
        df = self._read([d.path for d in batch_dirs])
        df.coalesce(max(file_count, 1)).write.parquet(staging_path)
        with self._own.creating(compacted_path):
            self._files.rename(staging_path, compacted_path)

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _folders(self) -> list[_BatchDir]:
        matches = filter(
            None, map(_BATCH_DIR_PATTERN.fullmatch, self._files.names_in(self._path))
        )
        return [
            _BatchDir(f"{self._path}/{m[0]}", int(m[1]), int(m[2] or m[1]), bool(m[2]))
            for m in matches
        ]

    def _current(self) -> list[_BatchDir]:
        """Return the directories not covered by another's batch range, in batch order."""
        active_dirs: list[_BatchDir] = []
        for batch_dir in sorted(
            self._folders(), key=lambda d: (d.first, -d.last, not d.is_merged)
        ):
            if not active_dirs or batch_dir.first > active_dirs[-1].last:
                active_dirs.append(batch_dir)
        return active_dirs
