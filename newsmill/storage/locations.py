"""Paths on any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import time
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder path with file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path}/{child}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def is_mounted(self) -> bool:
        """Whether the path supports local file I/O, as on a local disk or a network mount."""
        return self._file_system.getUri().getScheme() == "file"

    @property
    def mounted_path(self) -> str:
        """The absolute path without its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().getPath()

    @property
    def qualified_path(self) -> str:
        """The absolute path with its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> Location:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def glob(self, pattern: str) -> list[Location]:
        """List paths matching ``pattern`` under this folder. A missing folder has no matches."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return [Location(self.spark, match.getPath().toString()) for match in matches]

    def move_to(self, target: Location) -> None:
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def touch(self) -> None:
        self._file_system.setTimes(self._hadoop_path, time.time_ns() // 1_000_000, -1)

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/.draft-{uuid4().hex}"
        )
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolder(Location):
    """A new, uniquely named folder. This is the only kind of path that the library deletes."""

    def __init__(self, parent: Location, label: str) -> None:
        super().__init__(parent.spark, f"{parent}/{label}-{uuid4().hex}")
        self.make_folder()

    def discard(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)

    def discard_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)
