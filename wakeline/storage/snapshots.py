"""Time travel using a full table snapshot per refresh, keyed by load ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wakeline.schemas import LONG, build_schema
from wakeline.storage.table import Table, keep_layout


class EmptySnapshotError(ValueError):
    """Raised when writing an empty snapshot, which would be indistinguishable from a missing one."""


class Snapshots:
    """Snapshots of a table, each stored in its own Parquet partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._table = Table(
            spark, path, build_schema(schema, load_id=LONG), partition_by="load_id"
        )

    def write(self, df: DataFrame, load_id: int) -> None:
        """Write `df` as the snapshot for `load_id`, overwriting only that snapshot.

        An empty write overwrites no partitions, so empty input is detected without evaluating `df` twice.
        """
        snapshot = df.withColumn("load_id", lit(load_id).cast(LONG))
        if not self._table.overwrite_partitions(snapshot, layout=keep_layout):
            raise EmptySnapshotError(
                f"Snapshot {load_id} of {self._table.path} would be empty"
            )

    def load_ids(self) -> list[int]:
        """Return the load IDs of the stored snapshots, oldest first."""
        return sorted(map(int, self._table.partitions()))

    def read_as_of(self, load_id: int) -> DataFrame:
        """Read the latest snapshot at or before `load_id`, including its `load_id` column; empty if none exists."""
        candidate_ids = [
            str(stored_id) for stored_id in self.load_ids() if stored_id <= load_id
        ]
        return self._table.read_partitions(candidate_ids[-1:])
