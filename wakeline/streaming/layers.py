"""Streaming ingestion into the bronze and silver layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from wakeline.plans.silver import (
    DATED_SILVER_SCHEMA,
    clean_reports,
    filter_identified_reports,
    with_report_date,
)
from wakeline.schemas import (
    BRONZE_SCHEMA,
    LONG,
    REPORT_DETAIL_COLUMNS,
    REPORT_KEY,
    STRING,
    build_schema,
)
from wakeline.storage.table import keep_layout
from wakeline.streaming.job import StreamingJob, append_new_records


class BronzeStream(StreamingJob):
    """Ingests each input line as a bronze row with its `file_name`. A replayed batch overwrites its own partition."""

    schema = build_schema(BRONZE_SCHEMA, file_name=STRING, batch_id=LONG)
    partition_by = "batch_id"

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        bronze_df = batch_df.withColumn("batch_id", lit(batch_id).cast(LONG))
        self.table.overwrite_partitions(bronze_df, layout=keep_layout)

    def ingested_files(self) -> DataFrame:
        """Return the row count, null timestamp and MMSI counts, and time range of each non-empty file."""
        return (
            self.table.read_partitions(None)
            .groupBy("file_name")
            .agg(
                count("*").alias("n_rows"),
                count_if(isnull("timestamp")).alias("n_no_time"),
                count_if(isnull("mmsi")).alias("n_no_mmsi"),
                F.min("timestamp").alias("first_time"),
                F.max("timestamp").alias("last_time"),
            )
        )


class SilverStream(StreamingJob):
    """Cleans and deduplicates reports, keeping the earliest batch's row however late duplicates arrive."""

    schema = DATED_SILVER_SCHEMA

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        append_new_records(
            self.table,
            with_report_date(clean_reports(filter_identified_reports(batch_df))),
            REPORT_KEY,
            REPORT_DETAIL_COLUMNS,
        )
