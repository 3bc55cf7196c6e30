"""Traffic breakdowns by ship category, hour of the week, destination and vessel size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    grouping_id,
    hour,
    lower,
    row_number,
    stddev_samp,
    trunc,
    try_divide,
    weekday,
    when,
)

from wakeline.functions.measures import (
    MEASURES,
    STATIONARY_THRESHOLD_KNOTS,
    valid_or_null,
)
from wakeline.functions.ship_types import CATEGORIES, ship_category
from wakeline.functions.text import strip_padding
from wakeline.functions.times import hour_start, utc_clock, utc_date
from wakeline.operators.joins import join_null_safe
from wakeline.operators.ranking import exact_quantiles
from wakeline.plans.silver import with_report_date

LENGTH_CLASS_METRES = 50


def with_category(silver: DataFrame) -> DataFrame:
    """Add the `ship_type_category` column."""
    return silver.withColumn("ship_type_category", ship_category())


def vessel_subtotals() -> list[Column]:
    """Return per-vessel partial aggregates that `traffic_totals` can roll up to any coarser grain."""
    speed = valid_or_null("sog")
    return [
        count("*").alias("n_reports"),
        F.sum(speed).alias("sog_sum"),
        count(speed).alias("n_speeds"),
    ]


def traffic_totals() -> list[Column]:
    """Return aggregates over `vessel_subtotals`: report count, exact distinct vessels and mean valid speed."""
    return [
        F.sum("n_reports").alias("n_reports"),
        count_distinct("mmsi").alias("n_vessels"),
        try_divide(F.sum("sog_sum"), F.sum("n_speeds")).alias("mean_sog"),
    ]


def compare_label_categories(silver: DataFrame) -> DataFrame:
    """Return each ship type's traffic and its category with and without matching text labels such as `tug`."""
    return (
        silver.groupBy("ship_type")
        .agg(count("*").alias("n_reports"), count_distinct("mmsi").alias("n_vessels"))
        .select(
            "ship_type",
            ship_category().alias("category_by_code"),
            ship_category(match_labels=True).alias("category_by_label"),
            "n_reports",
            "n_vessels",
        )
    )


def cube(silver: DataFrame) -> DataFrame:
    """Aggregate traffic for every grouping set of date, category and transmitter class.

    `total_level` is a bitmask of the rolled-up dimensions: 4, 2 and 1 respectively.
    """
    dimensions = ["report_date", "ship_type_category", "type_of_mobile"]
    return (
        with_category(with_report_date(silver))
        .groupBy(*dimensions, "mmsi")
        .agg(*vessel_subtotals())
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("total_level"), *traffic_totals())
        .select("total_level", *dimensions, "n_reports", "n_vessels", "mean_sog")
    )


def compute_weekday_hour_profile(silver: DataFrame) -> DataFrame:
    """Count vessel-hours for each of the week's 168 hours, with one column per category. Monday is 1."""
    vessel_hours = with_category(silver).select(
        "mmsi", "ship_type_category", hour_start("timestamp").alias("start")
    )
    conditions = {
        f"n_{name.lower()}": col("ship_type_category") == name for name in CATEGORIES
    }
    counts = (
        vessel_hours.distinct()
        .groupBy(
            (weekday(utc_date("start")) + 1).alias("weekday"),
            hour(utc_clock("start")).alias("hour"),
        )
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    hour_spine = silver.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id div 24 + 1) AS weekday", "int(id % 24) AS hour"
    )
    return hour_spine.join(counts, ["weekday", "hour"], "left").fillna(
        0, list(conditions)
    )


def rank_destinations(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` declared destinations by vessel count, per week and category."""
    keys = ["week_start", "ship_type_category"]
    rank_window = Window.partitionBy(keys).orderBy(
        desc("n_vessels"), desc("n_reports"), "destination"
    )
    return (
        with_category(silver)
        .withColumn("week_start", trunc(utc_date("timestamp"), "week"))
        .withColumn("destination", lower(strip_padding("destination")))
        .filter("destination NOT IN ('', 'unknown')")
        .groupBy(*keys, "destination")
        .agg(count_distinct("mmsi").alias("n_vessels"), count("*").alias("n_reports"))
        .select(
            *keys,
            row_number().over(rank_window).alias("place"),
            "destination",
            "n_vessels",
            "n_reports",
        )
        .filter(col("place") <= top_n)
    )


def compute_speed_stats_by_size(silver: DataFrame) -> DataFrame:
    """Compute exact speed statistics for moving vessels, per category and length class (null if unknown)."""
    keys = ["ship_type_category", "length_class"]
    length = col("length")
    length_class = when(
        length.between(1, 500),
        floor(length / LENGTH_CLASS_METRES) * LENGTH_CLASS_METRES,
    )
    moving_reports = (
        with_category(silver)
        .filter(col("sog").between(STATIONARY_THRESHOLD_KNOTS, MEASURES["sog"].high))
        .withColumn("length_class", length_class.cast("int"))
    )
    stats = moving_reports.groupBy(keys).agg(
        count("*").alias("n_reports"),
        count_distinct("mmsi").alias("n_vessels"),
        avg("sog").alias("mean_sog"),
        stddev_samp("sog").alias("stddev_sog"),
    )
    quantiles = exact_quantiles(
        moving_reports, keys, "sog", {"median_sog": 0.5, "p95_sog": 0.95}
    )
    return join_null_safe(stats, quantiles, keys, "inner")
