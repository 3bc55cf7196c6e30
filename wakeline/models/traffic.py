"""Forecast one week of hourly traffic per ship category from the preceding weeks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_date,
    weekday,
    when,
)

from wakeline.delivery_period import DeliveryPeriod
from wakeline.functions.ship_types import CATEGORIES, ship_category
from wakeline.functions.times import HOUR_SECONDS, time_slot

WEEK_HOURS = 7 * 24

# Smoothing prior, in vessel-hours, that shrinks seasonal factors towards 1 when data is sparse.
_PRIOR_VESSEL_HOURS = 10.0


def forecast_traffic(silver: DataFrame, period: DeliveryPeriod) -> DataFrame:
    """Return actual and forecast vessel counts per category and hour for the period's last seven days.

    The forecast is the category's mean over the earlier hours, multiplied by seasonal factors for
    hour of day and weekday/weekend. Hours with no data in the entire feed are excluded from training.
    """
    first_date, last_date = period.bounds()
    end = (unix_date(last_date) + 1) * 24
    start = unix_date(first_date) * 24
    test_start = end - WEEK_HOURS
    keys = {
        "hour_no": time_slot("timestamp", HOUR_SECONDS),
        "ship_type_category": ship_category(),
    }
    counts = (
        silver.withColumns(keys)
        .groupBy(*keys)
        .agg(count_distinct("mmsi").alias("n_vessels"))
    )
    hour_no = col("hour_no")
    is_training_hour = (hour_no < test_start) & (
        F.sum("n_vessels").over(Window.partitionBy("hour_no")) > 0
    )
    hourly_counts = (
        silver.sparkSession.range(1, numPartitions=1)
        .select(explode(sequence(least(start, test_start), end - 1)).alias("hour_no"))
        .withColumn("ship_type_category", explode(lit(list(CATEGORIES))))
        .join(counts, list(keys), "left")
        .fillna({"n_vessels": 0})
        .withColumn("observed", when(is_training_hour, col("n_vessels")))
    )
    level = coalesce(
        avg("observed").over(Window.partitionBy("ship_type_category")), lit(0.0)
    )

    def seasonal_factor(season: Column) -> Column:
        window = Window.partitionBy("ship_type_category", season)
        observed = coalesce(F.sum("observed").over(window), lit(0))
        expected = count("observed").over(window) * level
        return (observed + _PRIOR_VESSEL_HOURS) / (expected + _PRIOR_VESSEL_HOURS)

    is_weekend = weekday(date_from_unix_date(floor(hour_no / 24))) >= 5
    return (
        hourly_counts.withColumn(
            "forecast_vessels",
            level * seasonal_factor(pmod(hour_no, 24)) * seasonal_factor(is_weekend),
        )
        .filter(hour_no >= test_start)
        .withColumn(
            "hour_start", timestamp_seconds(hour_no.cast("long") * HOUR_SECONDS)
        )
        .select("hour_start", "ship_type_category", "n_vessels", "forecast_vessels")
    )
