"""Shared model utilities: the holdout split and reproducible training sets."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

SEED = 7
ROWS_PER_TRAINING_TASK = 50_000

# Sentinel for missing features. Features are never negative, so a tree can split these rows off.
MISSING_VALUE = -1.0


def is_held_out() -> Column:
    """Return whether the row is in the holdout set. Splitting by vessel prevents train/test leakage."""
    return col("mmsi") % 5 == 0


def feature_array(features: Sequence[Column | str]) -> Column:
    """Assemble features into an array of doubles, using `MISSING_VALUE` for null and non-finite values."""
    values = (
        col(feature) if isinstance(feature, str) else feature for feature in features
    )
    return array(
        *(
            when(F.abs(value) < math.inf, value).otherwise(MISSING_VALUE).cast("double")
            for value in values
        )
    )


def with_feature_vector(examples: DataFrame) -> DataFrame:
    """Convert the `features` array column to an MLlib vector."""
    return examples.withColumn("features", array_to_vector("features"))


def build_training_set(
    examples: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition and sort the `n_rows` examples by `keys`, and vectorize their features.

    MLlib draws random numbers per partition. Deterministic partitioning and ordering ensure that the
    same examples produce the same model, regardless of other input rows or the input's partitioning.
    """
    n_partitions = math.ceil(n_rows / ROWS_PER_TRAINING_TASK)
    return with_feature_vector(
        examples.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    )
