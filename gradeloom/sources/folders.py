"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A path on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._location.getFileSystem(self._spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    def child(self, name: str) -> Folder:
        return Folder(self._spark, posixpath.join(self.path, name))

    def sibling(self, name: str) -> Folder:
        return Folder(self._spark, posixpath.join(posixpath.dirname(self.path), name))

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def child_names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM, since one Py4J call per path takes seconds for a large directory.
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            posixpath.basename(path) for path in joined_paths.split("\0") if path
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in this directory, recursively."""
        return self._files.getContentSummary(self._location).getLength()

    def size_and_time(self) -> tuple[int, int]:
        """Return the size in bytes and modification time of the file at this path."""
        status = self._files.getFileStatus(self._location)
        return status.getLen(), status.getModificationTime()

    def is_complete(self, marker: str = _SUCCESS_MARKER) -> bool:
        """Return whether the marker file for a completed write exists."""
        return self.child(marker).exists()

    def mark_complete(self, marker: str = _SUCCESS_MARKER) -> None:
        """Create a completion marker, even on clusters that disable Spark's own ``_SUCCESS`` file."""
        self._files.createNewFile(self.child(marker)._location)

    def rename(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"Could not rename {self.path} to {target.path}")


class TemporaryFolder(Folder):
    """A new directory, deleted by :meth:`remove` or on application exit. No other directory is ever deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
