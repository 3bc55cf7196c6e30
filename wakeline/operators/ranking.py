"""Global row numbers and exact quantiles without a single-partition sort."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    floor,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from wakeline.operators.joins import join_null_safe, hint_shuffle_join
from wakeline.storage.scratch import materialize


def number_rows(
    df: DataFrame, order: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers by `order`, ascending with nulls last. The sort key must be unique.

    Each range partition is numbered independently, then offset by the row counts of earlier partitions.
    Spark resamples range boundaries on every evaluation, so the partitions are materialized before counting.
    """
    sort_cols = [asc_nulls_last(column) for column in order]
    partitioned = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = start - first_id
        start += n_rows
    # Pass the offsets as one JSON literal; a list would be sent to the JVM one element at a time.
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_range")
    return partitioned.withColumn(output_col, col(output_col) + offset).drop("_range")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    weight: Column | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles of `value_col` per key, one column per entry in `probabilities`.

    `weight` is the number of observations a row represents. Null values are ignored and null keys
    compare equal. Spark's `percentile` holds all of a group's distinct values in one task; this
    counts them, range-partitions them and ranks them within each partition instead.
    """
    counts = df.dropna(subset=[value_col]).groupBy(*keys, value_col)
    counts = counts.agg((count("*") if weight is None else F.sum(weight)).alias("_n"))
    partitioned = materialize(
        counts.repartitionByRange(*keys, value_col).withColumn(
            "_range", spark_partition_id()
        )
    )

    key_window = Window.partitionBy(*keys)
    sizes = partitioned.groupBy(*keys, "_range").agg(F.sum("_n").alias("_size"))
    sizes = sizes.withColumns(
        {
            "_before": F.sum("_size").over(key_window.orderBy("_range")) - col("_size"),
            "_total": F.sum("_size").over(key_window),
        }
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy(value_col)
    ranked = join_null_safe(
        partitioned, hint_shuffle_join(sizes), [*keys, "_range"], "inner"
    ).withColumn("_up_to", col("_before") + F.sum("_n").over(range_window))

    def quantile(probability: float) -> Column:
        rank = (col("_total") - 1) * probability
        lower, upper = (
            F.min(when(col("_up_to") > index, col(value_col)))
            for index in (floor(rank), ceil(rank))
        )
        return lower + (upper - lower) * F.max(rank - floor(rank))

    return ranked.groupBy(*keys).agg(
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )
