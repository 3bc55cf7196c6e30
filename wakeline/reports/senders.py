"""Distinct transmitter estimates per sea area and heavy-hitter detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import BinaryType

from wakeline.functions.grid import Grid
from wakeline.functions.measures import has_position
from wakeline.operators.joins import Lookup
from wakeline.plans.silver import filter_identified_reports, with_report_date
from wakeline.schemas import DATE, INT, LONG, build_schema
from wakeline.storage.scratch import materialize

AREA_SUMMARY_SCHEMA = build_schema(
    cell_y=INT, cell_x=INT, n_rows=LONG, vessel_sketch=BinaryType(), report_date=DATE
)

# A HyperLogLog sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def summarize_areas(reports: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of vessels per date and one-degree cell."""
    return (
        with_report_date(filter_identified_reports(reports).filter(has_position()))
        .withColumns(Grid(1).cell_columns())
        .groupBy("report_date", "cell_y", "cell_x")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("mmsi", _SKETCH_BITS).alias("vessel_sketch"),
        )
    )


def estimate_rolling_vessels(summaries: DataFrame) -> DataFrame:
    """Estimate distinct vessels per cell for each date and for the seven-day window ending on that date."""
    is_current_day = col("days_ago") == 0
    return (
        summaries.withColumn("vessels_day", hll_sketch_estimate("vessel_sketch"))
        .withColumn("days_ago", explode(sequence(lit(0), lit(6))))
        .groupBy(
            date_add("report_date", "days_ago").alias("report_date"), "cell_y", "cell_x"
        )
        .agg(
            F.max(when(is_current_day, col("n_rows"))).alias("n_rows"),
            F.max(when(is_current_day, col("vessels_day"))).alias("vessels_day"),
            hll_sketch_estimate(hll_union_agg("vessel_sketch")).alias("vessels_7d"),
        )
        .filter("n_rows IS NOT NULL")
    )


def find_heavy_hitters(reports: DataFrame, threshold_divisor: int = 500) -> DataFrame:
    """Return the transmitters that account for at least `1 / threshold_divisor` of a load's rows.

    Map-side aggregation shuffles only one row per transmitter from each task, which is no more than
    a frequent-items sketch would send, so `est_rows` is an exact count.
    """
    sender_counts = materialize(
        reports.filter("mmsi IS NOT NULL")
        .groupBy("load_date", "mmsi")
        .agg(count("*").alias("est_rows"))
    )
    load_totals = sender_counts.groupBy("load_date").agg(
        F.sum("est_rows").alias("load_rows")
    )
    return (
        Lookup(load_totals, "load_date")
        .join_to(sender_counts)
        .filter(col("est_rows") * threshold_divisor >= col("load_rows"))
        .select("load_date", "mmsi", "load_rows", "est_rows")
    )
