"""Directory listings, moves and small marker files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory, addressed by a Hadoop URI such as `s3a://bucket/gold` or `/data/gold`."""

    def __init__(self, spark: SparkSession, uri: str, parent: "Location | None" = None):
        self.spark = spark
        self.uri = uri
        self._parent = parent

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}", self)

    def beside(self, suffix: str) -> "Location":
        """Return the sibling location formed by appending `suffix` to this location's name."""
        return Location(self.spark, self.uri.rstrip("/") + suffix, self)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether the URI, treated as a glob pattern, matches any path."""
        return bool(self._file_system.globStatus(self._path))

    def scheme(self) -> str:
        """Return the file system's URI scheme, such as `s3a`, `hdfs` or `file`."""
        return self._file_system.getUri().getScheme()

    def names(self) -> list[str]:
        """Return the sorted entry names. Intended for small directories."""
        return sorted(self.iter_names())

    def iter_names(self) -> Iterator[str]:
        """Lazily yield the directory's entry names, skipping those that start with a dot."""
        if self.exists():
            entries = self._file_system.listStatusIterator(self._path)
            while entries.hasNext():
                if not (name := entries.next().getPath().getName()).startswith("."):
                    yield name

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Write a small file. Fails if the file already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Move this directory to `target`, which must not exist and must be on the same file system."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")

    @cached_property
    def _path_class(self):
        return (
            self._parent._path_class
            if self._parent
            else getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        )

    @cached_property
    def _path(self):
        return self._path_class(self.uri)

    @cached_property
    def _file_system(self):
        if self._parent:
            return self._parent._file_system
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )


class WorkFolder(Location):
    """A randomly named temporary directory created by this application, which deletes no other directories."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, (parent / self.name).uri, parent)
        self._file_system.mkdirs(self._path)

    def remove(self, first: str | None = None) -> None:
        """Delete the directory recursively, starting with the file named by `first`, if given."""
        for target in ([self / first] if first else []) + [self]:
            self._file_system.delete(target._path, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._path)
