"""Utilities for any file system that Spark can access: local, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for listings, marker files and small text files. Table data goes through Spark."""

    def __init__(self, spark: SparkSession):
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def data_sizes(self, directory: str) -> list[int]:
        """Return the size in bytes of each file in a directory that Spark would read as data."""
        fs, hadoop_path = self._resolve(directory)
        statuses = fs.listStatus(hadoop_path)
        return [
            s.getLen()
            for s in statuses
            if not s.getPath().getName().startswith(("_", "."))
        ]

    def create_folder(self, directory: str) -> str:
        """Create a directory if it does not exist, and return its fully qualified URI."""
        fs, hadoop_path = self._resolve(directory)
        fs.mkdirs(hadoop_path)
        return fs.makeQualified(hadoop_path).toString()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a UTF-8 file."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(bytearray(text.encode()))

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a new UTF-8 file by writing a staging file and renaming it."""
        self.write_text(f"{path}.draft", text)
        self.rename(f"{path}.draft", path)

    def rename(self, source_path: str, target_path: str) -> None:
        """Rename a file or directory. ``target_path`` must not already exist."""
        fs, hadoop_path = self._resolve(target_path)
        if not fs.rename(self._hadoop_path(source_path), hadoop_path):
            raise OSError(f"Could not create {target_path}.")

    def read_text(self, path: str) -> str:
        """Return the contents of a UTF-8 file."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def set_modified(self, path: str, epoch_millis: int) -> None:
        """Set a file's modification time, if the file system supports it."""
        fs, hadoop_path = self._resolve(path)
        fs.setTimes(hadoop_path, epoch_millis, -1)

    def _resolve(self, path: str):
        hadoop_path = self._hadoop_path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


class OwnedDirCleaner(FileSystemClient):
    """Deletes directories, but only those whose creation this instance tracked."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        self._created: set[str] = set()

    @contextmanager
    def creating(self, *directories: str) -> Iterator[None]:
        """Mark directories written in a ``with`` block as owned, unless they already existed."""
        new_dirs = [
            directory for directory in directories if not self.exists(directory)
        ]
        yield
        self._created.update(new_dirs)

    def remove_if_own(self, directory: str) -> None:
        """Delete a directory only if :meth:`creating` marked it as owned."""
        if directory in self._created:
            fs, hadoop_path = self._resolve(directory)
            fs.delete(hadoop_path, True)
            self._created.remove(directory)
