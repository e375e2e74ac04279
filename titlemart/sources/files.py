"""File system utilities for any Hadoop-compatible storage that Spark can access."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_parquet(rows: DataFrame, folder: str) -> None:
    """Write Parquet to a new folder. No _SUCCESS marker is needed, as the path is only exposed once complete."""
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(folder)


class FileSystem:
    """Wrapper around the Hadoop file system for a given location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which resolves to the same location in any session."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._hadoop.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is an existing folder."""
        return self._hadoop.isDirectory(self._path(path))

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob, without transferring the listing to Python."""
        statuses = self._hadoop.globStatus(
            self._path(re.sub(r"([][{}*?\\])", r"\\\1", folder) + f"/{pattern}")
        )
        return statuses[-1].getPath().getName() if statuses else None

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        folder, _, name = path.rpartition("/")
        temp_path = self._path(f"{folder}/.{name}.{uuid.uuid4().hex}")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Create a uniquely named folder under ``parent``."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._hadoop.mkdirs(self._path(path))
        return OwnFolder(path, self._hadoop, self._path(path))


class OwnFolder:
    """A folder created by this process. These are the only paths the library ever deletes."""

    def __init__(self, path: str, hadoop_fs: object, hadoop_path: object) -> None:
        self.path = path
        self._hadoop = hadoop_fs
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._hadoop.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the Spark application exits."""
        self._hadoop.deleteOnExit(self._hadoop_path)
