"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, lit, row_number


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by `order`. Columns given by name sort ascending with nulls last.

    Null keys compare equal. Spark applies the window limit before and after the shuffle, so a heavily
    duplicated key shuffles only one row per input task.
    """
    if not order:
        return df.dropDuplicates(list(keys))
    sort_cols = [
        asc_nulls_last(column) if isinstance(column, str) else column
        for column in order
    ]
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def deduplicate_unseen(
    df: DataFrame, seen: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Apply `deduplicate_by_key`, excluding keys that already exist in `seen`.

    Seen keys are added as marker rows that sort first, so the anti join and deduplication share one shuffle.
    """
    markers = seen.select(*keys, lit(True).alias("_is_seen"))
    deduplicated = deduplicate_by_key(
        df.unionByName(markers, allowMissingColumns=True), keys, ["_is_seen", *order]
    )
    return deduplicated.filter("_is_seen IS NULL").drop("_is_seen")
