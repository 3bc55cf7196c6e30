"""The four gold dimension tables, each containing only the members present in silver."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, pmod, unix_seconds, when

from wakeline.functions.keys import date_id, hash_key, vessel_id
from wakeline.functions.ship_types import ship_category
from wakeline.functions.times import DAY_SECONDS, utc_clock, utc_date
from wakeline.schemas import VESSEL_ATTRIBUTE_COLUMNS


def dim_ship_type_category(
    silver: DataFrame, *, match_labels: bool = False
) -> DataFrame:
    """Build the ship category dimension, keyed by a hash of the category name."""
    category = ship_category(match_labels=match_labels).alias("ship_type_category")
    categories = silver.select("ship_type").distinct().select(category).distinct()
    return categories.select(
        hash_key("ship_type_category").alias("ship_type_category_id"), "*"
    )


def dim_ship_type(silver: DataFrame, *, match_labels: bool = False) -> DataFrame:
    """Build the ship type dimension with a foreign key to its category. A null type produces one all-null row."""
    category = when(isnotnull("ship_type"), ship_category(match_labels=match_labels))
    return (
        silver.select("ship_type")
        .distinct()
        .select(
            hash_key("ship_type").alias("ship_type_id"),
            col("ship_type").alias("ship_type_code"),
            hash_key(category).alias("ship_type_category_id"),
        )
    )


def dim_vessel(silver: DataFrame) -> DataFrame:
    """Build the vessel dimension, with one row per distinct combination of mmsi and vessel attributes.

    `vessel_id` is derived from mmsi, imo and name only, so it may not be unique. Deduplicate this
    table by `vessel_id` before joining facts to it.
    """
    return (
        silver.select("mmsi", *VESSEL_ATTRIBUTE_COLUMNS)
        .distinct()
        .withColumn("vessel_id", vessel_id())
    )


def dim_time(silver: DataFrame) -> DataFrame:
    """Build the time dimension: one row per distinct report timestamp, with UTC calendar fields and labels."""
    return (
        silver.select("timestamp")
        .distinct()
        .withColumns(
            {
                "date": utc_date("timestamp"),
                "seconds": pmod(unix_seconds("timestamp"), DAY_SECONDS),
                "label": utc_clock("timestamp").cast("string"),
                "date_id": date_id("timestamp"),
            }
        )
        .selectExpr(
            "timestamp AS base_date_time",
            "date_id",
            "year(date) AS year",
            "month(date) AS month",
            "day(date) AS day",
            "int(seconds DIV 3600) AS hour",
            "int(seconds DIV 60 % 60) AS minute",
            "int(seconds % 60) AS second",
            "substring_index(label, ' ', 1) AS date",
            "substring_index(label, ' ', -1) AS time",
        )
    )
