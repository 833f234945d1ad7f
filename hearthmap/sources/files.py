"""Directory listing and small-file I/O on any file system accessible to the Spark session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, which resolves identically on all executors and in non-Spark libraries."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def new_path(self, parent: str, prefix: str = "") -> str:
        """Generate a unique path under ``parent`` and track it as owned by this instance."""
        path = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
        self._made.add(path)
        return path

    def remove_if_made_here(self, path: str) -> None:
        """Delete a file or directory only if this instance created it."""
        if path in self._made:
            self._system.delete(self._path(path), True)
            self._made.remove(path)

    def make_transient_folder(self, parent: str) -> str:
        """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
        folder = self.new_path(parent, "hearthmap-")
        self.make_folder(folder)
        self._system.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a uniquely named directory under ``parent`` and delete it when the context exits."""
        folder = self.new_path(parent)
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self.remove_if_made_here(folder)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory without overwriting an existing target."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"cannot rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a text file atomically via a temporary file. Raises FileExistsError if the path already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)
        self._made.add(path)
