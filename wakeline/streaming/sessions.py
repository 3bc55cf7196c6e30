"""Gap-based sessionization of vessel reports. Late reports can extend or merge existing sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, date_sub, exists, lit

from wakeline.functions.times import seconds_between, time_slot, utc_date
from wakeline.plans.silver import filter_identified_reports
from wakeline.schemas import DATE, LONG, TIMESTAMP, build_schema
from wakeline.storage.scratch import materialized
from wakeline.storage.table import DEFAULT_FORMAT, Table, get_partition_values
from wakeline.streaming.job import StreamingJob

SESSION_GAP_SECONDS = 1_800


class ReportingSessions(StreamingJob):
    """Maintains one row per vessel and session, partitioned by session end date.

    `n_rows` includes duplicates, so a replayed batch would be double-counted. For idempotency, rewritten
    rows store the batch ID, and a batch is skipped if its ID is already present.

    The index table `<path>_reach` stores the earliest session start date seen in each partition.
    A batch uses it to find the partitions it can affect without scanning the others.
    """

    schema = build_schema(
        mmsi=LONG,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        n_rows=LONG,
        batch_id=LONG,
        end_date=DATE,
    )
    partition_by = "end_date"

    def __init__(
        self, spark: SparkSession, path: str, table_format: str = DEFAULT_FORMAT
    ):
        super().__init__(spark, path, table_format)
        self._reach = Table(
            spark,
            f"{path.rstrip('/')}_reach",
            build_schema(end_date=DATE, first_date=DATE),
            table_format,
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(build_partial_sessions(batch_df)) as partial_sessions_df:
            affected_dates = self._dates_in_reach(partial_sessions_df)
            existing_df = self.table.read_for_update(affected_dates)
            if (
                affected_dates
                and existing_df.filter(col("batch_id") == batch_id).isEmpty()
            ):
                sessions_df = merge_sessions(
                    existing_df.select(partial_sessions_df.columns).unionByName(
                        partial_sessions_df
                    )
                )
                metadata_cols = {
                    "batch_id": lit(batch_id).cast(LONG),
                    "end_date": utc_date("session_end"),
                }
                with materialized(
                    sessions_df.withColumns(metadata_cols)
                ) as sessions_df:
                    self._extend_reach(sessions_df)
                    self.table.rewrite(sessions_df, affected_dates)

    def _extend_reach(self, sessions_df: DataFrame) -> None:
        """Widen the indexed date ranges. Call before writing sessions: too wide a range is safe, too narrow is not."""
        date_ranges_df = self._reach.read_for_update().union(
            sessions_df.select("end_date", utc_date("session_start"))
        )
        self._reach.overwrite(
            date_ranges_df.groupBy("end_date").agg(
                F.min("first_date").alias("first_date")
            )
        )

    def _dates_in_reach(self, partial_sessions_df: DataFrame) -> set:
        """Return the end dates of the partial sessions and of any existing sessions they could merge with."""
        dates = get_partition_values(
            partial_sessions_df.withColumn("end_date", utc_date("session_end")),
            "end_date",
        )
        if not dates:
            return set()
        range_start = date_sub("first_date", 1)
        range_end = date_add("end_date", 1)
        overlaps_batch = exists(
            lit(dates).cast("array<date>"),
            lambda date: date.between(range_start, range_end),
        )
        overlapping_df = self._reach.read_for_update().filter(overlaps_batch)
        return {*dates, *get_partition_values(overlapping_df, "end_date")}


def build_partial_sessions(reports_df: DataFrame) -> DataFrame:
    """Aggregate reports into one partial session per vessel and half-hour slot, which cannot contain a session gap."""
    return (
        filter_identified_reports(reports_df)
        .groupBy("mmsi", time_slot("timestamp", SESSION_GAP_SECONDS).alias("slot"))
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            count("*").alias("n_rows"),
        )
        .drop("slot")
    )


def merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each vessel's sessions that overlap or are at most `SESSION_GAP_SECONDS` apart.

    Regardless of report volume, a vessel has at most 48 new partial sessions and 48 stored sessions per day.
    """
    vessel_window = Window.partitionBy("mmsi").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        vessel_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "starts_anew",
            seconds_between(max_previous_end, "session_start") > SESSION_GAP_SECONDS,
        )
        .withColumn("session_no", count_if("starts_anew").over(vessel_window))
        .groupBy("mmsi", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("session_no")
    )
