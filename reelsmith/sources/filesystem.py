"""Path utilities for the file system configured in the Spark session."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in a path so that readers treat them literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


class Location:
    """A file or folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme that other libraries require."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def require(self) -> None:
        """Raise ``FileNotFoundError`` if the path does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"Input path does not exist: {self.path}")

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of this folder's entries that match a glob pattern."""
        matches = self._fs.globStatus(
            Location(self.spark, f"{escape_glob(self.path)}/{pattern}")._path
        )
        return sorted(match.getPath().getName() for match in matches or [])

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def _new_subfolder(self, prefix: str) -> Location:
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        return folder

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[Location]:
        """Create a temporary subfolder that is deleted when the context exits."""
        folder = self._new_subfolder(prefix)
        try:
            yield folder
        finally:
            self._fs.delete(folder._path, True)

    def subfolder_until_exit(self, prefix: str) -> Location:
        """Create a temporary subfolder that is deleted when the application exits."""
        folder = self._new_subfolder(prefix)
        self._fs.deleteOnExit(folder._path)
        return folder

    def move_to(self, target: Location) -> None:
        """Move to ``target`` with a single rename, failing if it already exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"Cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
