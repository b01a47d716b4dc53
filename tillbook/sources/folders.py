"""File utilities for any Hadoop-compatible file system available to the session."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on local disk, HDFS or an object store, resolved with Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified_path = self._new_path(str(path))
        self._files = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(unqualified_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._location, name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._files.exists(self._location):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on application exit. It must not already exist."""
        if self._files.exists(self._location):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    @contextmanager
    def temporary_child(self) -> Iterator["Folder"]:
        """Yield a uniquely named temporary subfolder and delete it when the context exits."""
        child = self / f"tillbook-{uuid.uuid4().hex}"
        child.create_temporary()
        try:
            yield child
        finally:
            self._files.delete(child._location, True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._location, f"_{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if name in self or not self._files.rename(
            temp_path, self._new_path(self._location, name)
        ):
            raise FileExistsError(f"{self.path}/{name}")
