"""Intermediate results materialized on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wakeline.storage.files import Location, WorkFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted on application exit, and return its URI."""
    folder = _create_work_folder(spark, label)
    folder.remove_on_exit()
    return folder.uri


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch Parquet files and return a DataFrame that reads them back.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, it allows downstream column
    pruning and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block, so long-running jobs do not leak scratch files."""
    folder = _create_work_folder(rows.sparkSession, "rows")
    try:
        yield _write_and_read_back(rows, folder.uri)
    finally:
        folder.remove()


class LoopState:
    """Materialized state of an iterative computation. Only the latest iteration is kept in storage."""

    def __init__(self, rows: DataFrame):
        self._folder = None
        self.advance(rows)

    def advance(self, rows: DataFrame) -> None:
        """Materialize the next state, which may be derived from `self.rows`, then delete the previous one."""
        folder = _create_work_folder(rows.sparkSession, "rows")
        folder.remove_on_exit()
        self.rows = _write_and_read_back(rows, folder.uri)
        self.release()
        self._folder = folder

    def release(self) -> None:
        """Delete the materialized state now instead of on application exit."""
        if self._folder:
            self._folder.remove()


def _create_work_folder(spark: SparkSession, label: str) -> WorkFolder:
    return WorkFolder(Location(spark, get_shared_folder(spark)), f"wakeline-{label}")


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
