"""File system utilities for small files, backed by Spark's Hadoop FileSystem client."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk. ``path`` is fully qualified."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._file_system.makeQualified(hadoop_path).toString().rstrip("/")

    def _at(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._at(name))

    def uri_of(self, name: str) -> str:
        """Return a file's URI in the format Spark uses for ``_metadata.file_path``."""
        return self._at(name).toUri().toString()

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        if not self.has(subfolder):
            return []
        statuses = self._file_system.listStatus(self._at(subfolder))
        return sorted(status.getPath().getName() for status in statuses)

    def is_file(self, name: str) -> bool:
        return self._file_system.getFileStatus(self._at(name)).isFile()

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._file_system.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._at(f".draft-{uuid.uuid4().hex}")
        target_path = self._at(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        if not self._file_system.exists(target_path) and self._file_system.rename(
            temp_path, target_path
        ):
            return True
        self._file_system.delete(temp_path, False)
        if not self._file_system.exists(target_path):
            raise OSError(f"could not create {self.path}/{name}")
        return False

    def create_subfolder(self, name: str) -> str:
        """Create a subdirectory if it does not exist, and return its path."""
        self._file_system.mkdirs(self._at(name))
        return f"{self.path}/{name}"

    def create_temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        path = self.create_subfolder(name)
        self._file_system.deleteOnExit(self._at(name))
        return path

    def remove(self) -> None:
        """Delete the directory recursively. Intended for scratch space the caller created."""
        self._file_system.delete(self._to_path(self.path), True)
