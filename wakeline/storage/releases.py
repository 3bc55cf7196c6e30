"""Atomic multi-table publishing, so readers never see a mix of old and new versions."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from wakeline.storage.files import Location


@dataclass(frozen=True)
class Releases:
    """Numbered versions of a directory of tables.

    Each version is written to its own directory and published by creating an empty marker file.
    Creating that file is atomic on both HDFS and object stores; no rename is needed.
    """

    spark: SparkSession
    root: str

    def folder(self, version: int) -> str:
        """Return the directory URI for `version`, whether or not it is published."""
        return (Location(self.spark, self.root) / "versions" / str(version)).uri

    def published(self) -> list[int]:
        """Return the published versions, oldest first."""
        return sorted(int(name) for name in self._markers.names() if name.isdigit())

    def current(self) -> int:
        """Return the latest published version."""
        versions = self.published()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published at {self.root}")
        return versions[-1]

    def publish(self, version: int) -> None:
        """Make `version` visible to new readers. All of its tables must already be written."""
        (self._markers / str(version)).create()

    @property
    def _markers(self) -> Location:
        return Location(self.spark, self.root) / "published"
