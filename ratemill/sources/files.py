"""File operations built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory path on one of the session's Hadoop file systems."""

    def __init__(
        self, spark: SparkSession, path: str, same_fs_path: StoragePath | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._near = same_fs_path

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}", self)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def parent(self) -> StoragePath:
        return StoragePath(self.spark, self.path.rpartition("/")[0], self)

    @cached_property
    def _path(self) -> JavaObject:
        return self._hadoop("fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return (
            self._near._system
            if self._near
            else self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        return (
            sorted(self._names_of(self._system.listStatus(self._path)))
            if self.exists()
            else []
        )

    def file_names(self) -> list[str]:
        """Return the names of the files in this directory and its partition subdirectories."""
        statuses = self._system.listStatus(self._path)
        return self._names_of(
            self._system.listStatus(self._hadoop("fs.FileUtil").stat2Paths(statuses))
        )

    def _names_of(self, statuses: JavaObject) -> list[str]:
        """Fetch all names in bulk, avoiding a Py4J round trip per file on large tables."""
        paths = self._hadoop("fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        return [path.rpartition("/")[2] for path in joined_paths.splitlines()]

    def _hadoop(self, name: str) -> JavaObject:
        return getattr(self.spark._jvm, f"org.apache.hadoop.{name}")

    def remove(self) -> None:
        """Recursively delete this path. Use only for files and directories created by the current run."""
        self._system.delete(self._path, True)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def new_folder(self, prefix: str) -> StoragePath:
        """Create a uniquely named subdirectory."""
        subdir = self / f"{prefix}-{uuid.uuid4().hex}"
        subdir.make_folder()
        return subdir

    def folder_until_exit(self, prefix: str) -> StoragePath:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self.new_folder(prefix)
        self._system.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def folder_for_a_while(self, prefix: str) -> Iterator[StoragePath]:
        """Yield a temporary subdirectory that is deleted when the `with` block exits."""
        temp_dir = self.new_folder(prefix)
        try:
            yield temp_dir
        finally:
            temp_dir.remove()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_file = StoragePath(self.spark, f"{self.path}.{uuid.uuid4().hex}.tmp")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        temp_file.rename_to(self)

    def rename_to(self, target: StoragePath) -> None:
        """Rename this path to `target`, raising `FileExistsError` rather than overwriting it."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.make_folder()
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")
