"""Audits of the daily loads, before any cleaning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    isnull,
    lit,
    nanvl,
    struct,
    when,
)
from pyspark.sql.types import DataType

from wakeline.delivery_period import DeliveryPeriod
from wakeline.functions.text import join_matching_names
from wakeline.functions.times import seconds_between, time_slot, utc_date
from wakeline.operators.joins import Lookup
from wakeline.operators.sequences import with_neighbours
from wakeline.plans.silver import filter_identified_reports
from wakeline.schemas import (
    DOUBLE,
    FEED_SCHEMA,
    LONG,
    REPORT_DETAIL_COLUMNS,
    REPORT_KEY,
    STRING,
)
from wakeline.storage.scratch import materialize

OUTAGE_SECONDS = 600


def reconcile_loads(loads: DataFrame) -> DataFrame:
    """Count dropped, redelivered, duplicate and retained rows per load, and measure late-arriving data."""
    key_counts = loads.groupBy("load_date", *REPORT_KEY).agg(
        count("*").alias("n_copies")
    )
    first_load_date = F.min("load_date").over(Window.partitionBy(*REPORT_KEY))
    status = (
        when(isnull("timestamp"), "bad_time")
        .when(isnull("mmsi"), "no_mmsi")
        .when(col("load_date") > first_load_date, "redelivered")
        .otherwise("new")
    )
    is_new = col("fate") == "new"
    days_late = when(is_new, datediff("load_date", utc_date("timestamp")))

    def count_rows(target_status: str) -> Column:
        return F.sum(when(col("fate") == target_status, col("n_copies")).otherwise(0))

    return (
        key_counts.withColumn("fate", status)
        .groupBy("load_date")
        .agg(
            F.sum("n_copies").alias("n_raw"),
            count_rows("bad_time").alias("n_bad_time"),
            count_rows("no_mmsi").alias("n_no_mmsi"),
            count_rows("redelivered").alias("n_redelivered"),
            (count_rows("new") - count_if(is_new)).alias("n_repeated"),
            count_if(is_new).alias("n_kept"),
            count_if(days_late > 0).alias("n_late"),
            greatest(F.max(days_late), lit(0)).alias("max_days_late"),
        )
    )


def profile_columns(reports: DataFrame) -> DataFrame:
    """Profile each feed column per load: null count, exact distinct count, range and maximum length."""
    value = col("value")
    null_number = lit(None).cast("double")
    null_length = lit(None).cast("int")
    return (
        _profile_columns_of_type(
            reports, LONG, number=value.cast("double"), length=null_length
        )
        .unionByName(
            _profile_columns_of_type(
                reports, DOUBLE, number=nanvl(value, null_number), length=null_length
            )
        )
        .unionByName(
            _profile_columns_of_type(
                reports, STRING, number=null_number, length=F.length(value)
            )
        )
    )


def _profile_columns_of_type(
    reports: DataFrame, data_type: DataType, number: Column, length: Column
) -> DataFrame:
    """Profile all columns of one type together to avoid casting values to strings."""
    columns = [field.name for field in FEED_SCHEMA if field.dataType == data_type]
    return (
        reports.unpivot("load_date", columns, "column_name", "value")
        .groupBy("load_date", "column_name", "value")
        .agg(count("*").alias("n_rows"))
        .groupBy("load_date", "column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            expr("sum(if(value IS NULL, n_rows, 0)) AS n_null"),
            count("value").alias("n_distinct"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
            F.max(length).alias("max_length"),
        )
    )


def find_conflicting_duplicates(bronze: DataFrame) -> DataFrame:
    """Find duplicate reports with conflicting values, where deduplication would lose information.

    Most reports are unique, so keys are counted first and only duplicates are compared in full.
    """
    reports = filter_identified_reports(bronze).withColumn("key", struct(*REPORT_KEY))
    duplicate_keys = materialize(
        reports.groupBy("key").count().filter("count > 1").select("key")
    )
    duplicates = Lookup(duplicate_keys, "key").join_to(reports)
    variants = duplicates.groupBy(*REPORT_KEY, *REPORT_DETAIL_COLUMNS).agg(
        count("*").alias("n_copies")
    )
    conflict_conditions = {
        name: expr(f"min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*))")
        for name in REPORT_DETAIL_COLUMNS
    }
    return (
        variants.groupBy(*REPORT_KEY)
        .agg(
            F.sum("n_copies").alias("n_copies"),
            count("*").alias("n_variants"),
            join_matching_names(conflict_conditions).alias("differing_columns"),
        )
        .filter("n_variants > 1")
    )


def find_outages(
    bronze: DataFrame, period: DeliveryPeriod, threshold_seconds: int = OUTAGE_SECONDS
) -> DataFrame:
    """Find feed-wide reporting gaps longer than `threshold_seconds`.

    Such a gap cannot fit within a time bucket of that length, so only each bucket's first and last
    timestamps need to be shuffled.
    """
    time_buckets = (
        bronze.filter(period.holds("timestamp"))
        .groupBy(time_slot("timestamp", threshold_seconds).alias("slot"))
        .agg(
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )
    return (
        with_neighbours(time_buckets, keys=[], order="first_time")
        .selectExpr("last_time AS last_heard", "next.first_time AS next_heard")
        .withColumn("silent_seconds", seconds_between("last_heard", "next_heard"))
        .filter(col("silent_seconds") > threshold_seconds)
    )
