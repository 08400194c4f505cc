"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on a local disk, HDFS or an object store, accessed through Hadoop's `FileSystem`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(self._root, name)

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._root).getLength()

    def visible_size(self) -> int:
        """Return the size in bytes excluding `hidden_entries`, such as the summary file that some committers write."""
        hidden_summaries = (
            self._system.getContentSummary(self._hadoop_path(path))
            for path in self.hidden_entries()
        )
        return self.size() - sum(summary.getLength() for summary in hidden_summaries)

    def hidden_entries(self) -> list[str]:
        """Recursively list the files and directories that Spark skips because their names start with `_` or `.`."""
        hidden_paths, glob_prefix = [], ""
        while self._system.globStatus(self._child(f"{glob_prefix}*")):
            statuses = self._system.globStatus(self._child(f"{glob_prefix}[_.]*"))
            hidden_paths += [status.getPath().toString() for status in statuses]
            glob_prefix += "[^_.]*/"
        return hidden_paths

    def make(self) -> None:
        self._system.mkdirs(self._root)

    def make_empty(self) -> None:
        """Create the directory. Raises `FileExistsError` if it already exists and is not empty."""
        if (
            self._system.exists(self._root)
            and self._system.listStatusIterator(self._root).hasNext()
        ):
            raise FileExistsError(f"{self.path} is not empty")
        self.make()

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Write a new file atomically. Raises `FileExistsError` if it already exists."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_name = f"_{uuid.uuid4().hex}.partial"
        with closing(self._system.create(self._child(temp_name), False)) as stream:
            stream.write(content)
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry without overwriting the destination. Both names are relative to the directory."""
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def make_until_exit(self) -> None:
        """Create the directory and delete it on application exit. Does nothing if it already exists."""
        if not self._system.exists(self._root):
            self.make()
            self._system.deleteOnExit(self._root)

    @contextmanager
    def made_for_block(self) -> Iterator[None]:
        """Create the directory, which must not already exist, and delete it when the context exits."""
        if self._system.exists(self._root):
            raise FileExistsError(self.path)
        self.make()
        try:
            yield
        finally:
            self.remove()

    def remove(self) -> None:
        """Delete the directory recursively. Use only for temporary directories created by this run."""
        self._system.delete(self._root, True)
