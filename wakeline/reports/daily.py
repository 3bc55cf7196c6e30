"""Daily traffic reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    isnull,
    lag,
    last,
    lit,
    row_number,
    struct,
    substring,
    try_divide,
)

from wakeline.delivery_period import DeliveryPeriod
from wakeline.functions.ship_types import CATEGORIES, OTHER, ship_category
from wakeline.operators.dedup import deduplicate_by_key
from wakeline.operators.joins import Lookup
from wakeline.plans.silver import filter_identified_reports, with_report_date
from wakeline.schemas import REPORT_KEY
from wakeline.storage.scratch import materialize


def traffic_by_category(
    fact: DataFrame,
    dim_time: DataFrame,
    dim_ship_type: DataFrame,
    dim_category: DataFrame,
) -> DataFrame:
    """Compute report count, vessel count and maximum speed per date and ship category from the star schema.

    Each `date_id` is prefixed with its day, so the keyed fact and the time dimension are both rolled up
    to daily grain before the join. Reports without a ship type count as `Other`.
    """
    day_id = substring("date_id", 1, len("yyyyMMdd")).alias("day_id")
    days = dim_time.select(day_id, "date").distinct()
    categories = dim_ship_type.join(
        dim_category, "ship_type_category_id", "left"
    ).select("ship_type_id", "ship_type_category")
    vessel_days = fact.groupBy(day_id, "ship_type_id", "vessel_id").agg(
        count("*").alias("n_reports"), F.max("sog").alias("max_sog")
    )
    return (
        Lookup(materialize(categories), "ship_type_id")
        .join_to(vessel_days, "left")
        .fillna({"ship_type_category": OTHER})
        .groupBy("day_id", "ship_type_category")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            count_distinct("vessel_id").alias("n_vessels"),
            F.max("max_sog").alias("max_sog"),
        )
        .join(days, "day_id", "left")
        .select("date", "ship_type_category", "n_reports", "n_vessels", "max_sog")
    )


def totals_by_date(silver: DataFrame, *keys: str) -> DataFrame:
    """Count reports and distinct vessels, grouped by date and any additional `keys`."""
    return (
        with_report_date(silver)
        .groupBy("report_date", *keys)
        .agg(count("*").alias("n_reports"), count_distinct("mmsi").alias("n_vessels"))
    )


def compute_restatements(loads: DataFrame) -> DataFrame:
    """Compute each date's cumulative totals as of every load that added reports for that date."""
    first_loads = (
        filter_identified_reports(loads)
        .groupBy(*REPORT_KEY)
        .agg(F.min("load_date").alias("load_date"))
    )
    vessel_first_load_date = F.min("load_date").over(
        Window.partitionBy("report_date", "mmsi")
    )
    increments = (
        with_report_date(first_loads)
        .groupBy("report_date", "mmsi", "load_date")
        .agg(count("*").alias("n_added"))
        .withColumn("is_new_vessel", col("load_date") == vessel_first_load_date)
        .groupBy("report_date", "load_date")
        .agg(
            F.sum("n_added").alias("n_added"),
            count_if("is_new_vessel").alias("n_new_vessels"),
        )
    )
    cumulative_window = Window.partitionBy("report_date").orderBy("load_date")
    return increments.select(
        "report_date",
        "load_date",
        row_number().over(cumulative_window).alias("revision"),
        "n_added",
        F.sum("n_added").over(cumulative_window).alias("n_reports"),
        F.sum("n_new_vessels").over(cumulative_window).alias("n_vessels"),
    )


def compute_vessel_trend(silver: DataFrame, period: DeliveryPeriod) -> DataFrame:
    """Count active vessels for every date and category, with a seven-day moving average and week-over-week change."""
    keys = ["report_date", "ship_type_category"]
    counts = (
        with_report_date(silver)
        .withColumn("ship_type_category", ship_category())
        .groupBy(keys)
        .agg(count_distinct("mmsi").alias("n_vessels"))
    )
    date_spine = period.dates(silver.sparkSession).withColumn(
        "ship_type_category", explode(lit(list(CATEGORIES)))
    )
    category_window = Window.partitionBy("ship_type_category").orderBy("report_date")
    prev_week_count = lag("n_vessels", 7).over(category_window)
    return (
        date_spine.join(counts, keys, "left")
        .fillna({"n_vessels": 0})
        .withColumns(
            {
                "mean_7d": avg("n_vessels").over(category_window.rowsBetween(-6, 0)),
                "week_change": try_divide(
                    col("n_vessels") - prev_week_count, prev_week_count
                ),
            }
        )
    )


def compute_retention_cohorts(reports: DataFrame, period: DeliveryPeriod) -> DataFrame:
    """Group vessels into cohorts by first-seen date and count how many are active on each later date."""
    period_reports = filter_identified_reports(reports).filter(
        period.holds("timestamp")
    )
    cohort_date = F.min("report_date").over(Window.partitionBy("mmsi"))
    return (
        with_report_date(period_reports)
        .select("mmsi", "report_date")
        .distinct()
        .withColumn("cohort_date", cohort_date)
        .groupBy(
            "cohort_date", datediff("report_date", "cohort_date").alias("days_later")
        )
        .agg(count("*").alias("n_vessels"))
        .withColumn(
            "cohort_size", F.max("n_vessels").over(Window.partitionBy("cohort_date"))
        )
        .withColumn("share", expr("n_vessels / cohort_size"))
    )


def traffic_by_flag(silver: DataFrame, register: DataFrame) -> DataFrame:
    """Aggregate reports, hulls and tonnage per date and flag, using an as-of join to the vessel register.

    Both inputs are first reduced to one row per hull and date, so the number of dates bounds the
    size of each window partition.
    """
    hull_days = (
        with_report_date(silver.filter("imo IS NOT NULL"))
        .groupBy("imo", "report_date")
        .agg(count("*").alias("n_reports"))
    )
    entries = deduplicate_by_key(
        register, ["imo", "valid_from"], [desc("entry_id")]
    ).select(
        "imo",
        col("valid_from").alias("report_date"),
        struct("flag", "gross_tonnage").alias("entry"),
    )
    as_of_window = Window.partitionBy("imo").orderBy("report_date", isnull("entry"))
    return (
        hull_days.unionByName(entries, allowMissingColumns=True)
        .withColumn("entry", last("entry", ignorenulls=True).over(as_of_window))
        .filter("n_reports IS NOT NULL")
        .groupBy("report_date", col("entry.flag").alias("flag"))
        .agg(
            F.sum("n_reports").alias("n_reports"),
            count("*").alias("n_hulls"),
            F.sum(coalesce("entry.gross_tonnage", lit(0))).alias("gross_tonnage"),
        )
    )
