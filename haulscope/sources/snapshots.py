"""A versioned Parquet table in which each snapshot is derived from the previous one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulscope.sources.files import FileSystemClient
from haulscope.sources.tables import create_empty_df

# One slot is being written, one holds the current version, and one retains the previous version
# for in-flight readers.
_SNAPSHOT_SLOTS = ("a", "b", "c")
_VERSION_MARKER_PREFIX = "_VERSION_"


class SnapshotTable:
    """A table for running totals, caches and stream state, with one row per asset or position.

    Plain Parquet cannot be overwritten while it is read, and a failed overwrite loses the table.
    Versions therefore rotate through three directories, and each is committed by a marker file.
    An interrupted job recovers the last committed version. Only a single writer is supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._path = path
        self._folders = [f"{path}/{slot}" for slot in _SNAPSHOT_SLOTS]
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def version(self) -> int | None:
        """Return the latest committed version number, or None if there is none yet."""
        return max(self._versions(), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version (below ``before``, if given), or no rows if there is none."""
        version_dirs = self._versions()
        target_version = max(
            (v for v in version_dirs if before is None or v < before), default=None
        )
        if target_version is None:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            version_dirs[target_version]
        )

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as a new version, or overwrite the latest version when a step is retried."""
        version_dirs = self._versions()
        if any(v > version for v in version_dirs):
            raise ValueError(
                f"{self._path} is already at version {max(version_dirs)}, past {version}."
            )
        free_dirs = [
            slot_dir
            for slot_dir in self._folders
            if slot_dir not in version_dirs.values()
        ]
        slot_dir = version_dirs.get(version) or (
            free_dirs[0] if free_dirs else version_dirs[min(version_dirs)]
        )
        df.select(self._schema.names).write.mode("overwrite").parquet(slot_dir)
        self._files.write_text(f"{slot_dir}/{_VERSION_MARKER_PREFIX}{version}", "")

    def _versions(self) -> dict[int, str]:
        return {
            int(name.removeprefix(_VERSION_MARKER_PREFIX)): slot_dir
            for slot_dir in self._folders
            for name in self._files.names_in(slot_dir)
            if name.startswith(_VERSION_MARKER_PREFIX)
        }
