"""Backfill many loads in one batch, reproducing the file layout of daily appends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    datediff,
    floor,
    max_by,
    pmod,
    struct,
    when,
)

from wakeline.operators.dedup import deduplicate_by_key
from wakeline.plans.incremental import LOADED_SILVER_SCHEMA
from wakeline.plans.silver import filter_identified_reports, to_silver, with_report_date
from wakeline.schemas import REPORT_DETAIL_COLUMNS, REPORT_KEY
from wakeline.storage.compaction import tasks_per_value
from wakeline.storage.scratch import materialized
from wakeline.storage.table import Table, keep_layout

ROWS_PER_TASK = 500_000

# Range partitioning on these columns co-locates duplicates and keeps each partition to a few dates.
_RANGE_KEY = ("timestamp", "mmsi")

# Number of hash slices of the range key, used to detect hot keys that would skew a range partition.
_N_SLICES = 256


def store_silver_by_load(loads: DataFrame, path: str) -> Table:
    """Write silver partitioned by report date, with files split by the load that first delivered each report.

    A single range shuffle on time co-locates duplicates. Within a date, rows with the typical arrival delay
    all belong to one load, so they are written directly. Only the remaining rows are repartitioned by load.
    Hot keys (many reports from one vessel in one second) bypass the range shuffle and are deduplicated map-side.
    """
    reports = with_report_date(filter_identified_reports(loads))
    key_slice = pmod(F.hash(*_RANGE_KEY), _N_SLICES)
    delay = datediff("load_date", "report_date")
    with materialized(
        reports.groupBy(
            "load_date", key_slice.alias("slice"), delay.alias("delay")
        ).count()
    ) as counts:
        n_rows, typical_delay = _get_row_count_and_typical_delay(counts)
        skewed_slices = _find_skewed_slices(counts, n_rows)
        n_tasks = _tasks_per_load(
            counts,
            ~col("delay").eqNullSafe(typical_delay) | col("slice").isin(skewed_slices),
        )

    is_skewed = key_slice.isin(skewed_slices)
    has_typical_delay = delay.eqNullSafe(typical_delay)
    # Each range task buffers its rows twice: once to sort by key and once to sort for the write.
    n_partitions = 2 * n_rows // ROWS_PER_TASK + 1
    range_partitioned = _with_first_load(
        reports.filter(~is_skewed).repartitionByRange(n_partitions, *_RANGE_KEY)
    )
    skewed_rows = _with_first_load(
        deduplicate_by_key(
            reports.filter(is_skewed), [*REPORT_KEY, "load_date"], REPORT_DETAIL_COLUMNS
        )
    )
    repartition_by_load = tasks_per_value("load_date", n_tasks, REPORT_KEY)
    load_partitioned = repartition_by_load(
        range_partitioned.filter(~has_typical_delay).unionByName(skewed_rows)
    )
    table = Table(
        loads.sparkSession, path, LOADED_SILVER_SCHEMA, partition_by="report_date"
    )
    table.overwrite(
        range_partitioned.filter(has_typical_delay).unionByName(load_partitioned),
        keep_layout,
    )
    return table


def date_contents(silver: DataFrame) -> DataFrame:
    """Return the load, row and vessel counts and the timestamp range for each report date."""
    return (
        silver.groupBy("report_date", "load_date", "mmsi")
        .agg(
            count("*").alias("n_rows"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
        .groupBy("report_date")
        .agg(
            count_distinct("load_date").alias("n_loads"),
            F.sum("n_rows").alias("n_rows"),
            count_distinct("mmsi").alias("n_vessels"),
            F.min("first").alias("first_time"),
            F.max("last").alias("last_time"),
        )
    )


def _with_first_load(reports: DataFrame) -> DataFrame:
    """Convert reports to silver rows, setting `load_date` to the earliest among each report's duplicates."""
    # Match the ordering in `to_silver` so that both windows share one sort.
    key_window = Window.partitionBy(*REPORT_KEY).orderBy(
        *map(asc_nulls_last, REPORT_DETAIL_COLUMNS)
    )
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return to_silver(
        reports.withColumn("load_date", F.min("load_date").over(unbounded_window))
    )


def _get_row_count_and_typical_delay(counts: DataFrame) -> tuple[int, int]:
    delay_counts = counts.groupBy("delay").agg(F.sum("count").alias("n_rows"))
    n_rows, typical_delay = delay_counts.agg(
        F.sum("n_rows"), max_by("delay", struct("n_rows", "delay"))
    ).first()
    return n_rows or 0, typical_delay or 0


def _find_skewed_slices(counts: DataFrame, n_rows: int) -> list[int]:
    """Return the slices whose row count exceeds the mean by more than `ROWS_PER_TASK`."""
    slice_counts = counts.groupBy("slice").agg(F.sum("count").alias("n_rows"))
    return [
        row.slice
        for row in slice_counts.filter(
            col("n_rows") > n_rows / _N_SLICES + ROWS_PER_TASK
        ).collect()
    ]


def _tasks_per_load(counts: DataFrame, needs_repartition: Column) -> dict[str, int]:
    """Return the task count for each load (at least one), sized for the rows matching `needs_repartition`."""
    n_tasks = (
        floor(F.sum(when(needs_repartition, col("count")).otherwise(0)) / ROWS_PER_TASK)
        + 1
    )
    return dict(counts.groupBy(col("load_date").cast("string")).agg(n_tasks).collect())
