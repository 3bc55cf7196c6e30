"""Detection of close encounters between moving vessels: near misses, escorts and pair fishing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from wakeline.functions.measures import is_under_way
from wakeline.functions.times import utc_date
from wakeline.operators.proximity import find_nearby_pairs
from wakeline.storage.scratch import materialize
from wakeline.tracks.fixes import FIX_COLUMNS


def find_encounters(
    fixes_df: DataFrame, max_nm: float = 0.2, max_seconds: int = 60
) -> DataFrame:
    """Aggregate contacts (pairs of fixes within `max_nm` and `max_seconds`) per vessel pair and day.

    `mmsi_a` is the lower MMSI, and each contact uses the timestamp of that vessel's fix.
    """
    moving_df = materialize(fixes_df.filter(is_under_way()).select(*FIX_COLUMNS))
    return (
        find_nearby_pairs(
            moving_df, moving_df, max_nm, max_seconds, condition=expr("a.mmsi < b.mmsi")
        )
        .groupBy(
            expr("a.mmsi AS mmsi_a"),
            expr("b.mmsi AS mmsi_b"),
            utc_date("a.timestamp").alias("report_date"),
        )
        .agg(
            count("*").alias("n_contacts"),
            F.min("a.timestamp").alias("first_time"),
            F.max("a.timestamp").alias("last_time"),
            F.min("distance_nm").alias("closest_nm"),
        )
    )
