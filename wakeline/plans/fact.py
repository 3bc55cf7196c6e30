"""The movement fact table: one row per silver report, built without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from wakeline.functions.keys import date_id, hash_key, vessel_id
from wakeline.schemas import FACT_SCHEMA, KEYED_FACT_SCHEMA


def fact_ship_movements(silver: DataFrame) -> DataFrame:
    """Select each report's measures with a `movement_id` that is unique, but not consecutive or stable across runs."""
    return _with_movement_id(silver).select(FACT_SCHEMA.names)


def keyed_fact(silver: DataFrame) -> DataFrame:
    """Build the movement fact table with foreign keys to the vessel, ship type and time dimensions."""
    return with_dimension_keys(_with_movement_id(silver)).select(
        KEYED_FACT_SCHEMA.names
    )


def with_dimension_keys(silver: DataFrame) -> DataFrame:
    """Add `vessel_id`, `ship_type_id` and `date_id`. They are computed without a join, so rows cannot fan out."""
    return silver.withColumns(
        {
            "vessel_id": vessel_id(),
            "ship_type_id": hash_key("ship_type"),
            "date_id": date_id("timestamp"),
        }
    )


def _with_movement_id(silver: DataFrame) -> DataFrame:
    return silver.withColumn("movement_id", monotonically_increasing_id())
