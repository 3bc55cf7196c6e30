"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wakeline.operators.dedup import deduplicate_unseen
from wakeline.storage.table import DEFAULT_FORMAT, Table, get_partition_values


class StreamingJob(ABC):
    """Updates `table` from a stream of bronze rows. Each table must be used with a single checkpoint."""

    schema: StructType
    partition_by: str | None = "report_date"

    def __init__(
        self, spark: SparkSession, path: str, table_format: str = DEFAULT_FORMAT
    ):
        self.table = Table(spark, path, self.schema, table_format, self.partition_by)

    @abstractmethod
    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a failure, the last batch is replayed with the same ID."""

    def start(
        self, stream_df: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. `1 minute`). If omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self.take_in)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint)
        )


def append_new_records(
    table: Table, df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str] = ()
) -> list[str]:
    """Append the first row by `order_by` for each key not yet in the table; return the partition values in `df`."""
    partitions = get_partition_values(df, table.partition_by)
    table.append(
        deduplicate_unseen(df, table.read_for_update(partitions), key_cols, order_by)
    )
    return partitions
