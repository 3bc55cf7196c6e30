"""Skew-resistant operators over ordered rows that avoid processing an entire key in one task.

A window partitioned only by vessel would make one task sort the full history of a high-volume
transmitter. These operators split each key's rows into slices (UTC days by default) and process
each slice independently. A second, small window over just the first and last entries of each slice
handles the boundaries, so the result is identical to that of a single window per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    unix_seconds,
    when,
)

from wakeline.functions.evaluation import repartition_for_reuse
from wakeline.functions.times import DAY_SECONDS, epoch_day
from wakeline.operators.joins import hint_shuffle_join
from wakeline.storage.scratch import materialize


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str] = (),
    order: str = "timestamp",
    slice_by: Column | None = None,
) -> DataFrame:
    """Add `previous` and `next` structs holding the lag and lead of `order` and `value_cols` per key.

    Keys must be non-null, `order` must be unique and non-null within a key, and `slice_by` must be
    non-decreasing in `order`. Rows are sorted only once; slice boundary values come from an aggregate.
    """
    sliced = df.withColumn("_slice", epoch_day(order) if slice_by is None else slice_by)
    sliced = repartition_for_reuse(sliced, *keys, "_slice")
    fields = [order, *value_cols]
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(order)
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    first, last = (
        struct(*(agg_fn(name, order).alias(name) for name in fields))
        for agg_fn in (min_by, max_by)
    )
    boundary_neighbours = sliced.groupBy(*keys, "_slice").agg(
        lag(last).over(key_window).alias("_before"),
        lead(first).over(key_window).alias("_after"),
    )
    neighbour_cols = {
        "previous": lag(struct(fields)).over(slice_window),
        "next": lead(struct(fields)).over(slice_window),
    }
    return (
        sliced.withColumns(neighbour_cols)
        .join(hint_shuffle_join(boundary_neighbours), [*keys, "_slice"], "left")
        .withColumns(
            {
                "previous": coalesce("previous", "_before"),
                "next": coalesce("next", "_after"),
            }
        )
        .select(*df.drop(*neighbour_cols).columns, *neighbour_cols)
    )


def collapse_runs(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], continues_run: Column
) -> DataFrame:
    """Collapse each run of consecutive rows per key into one row (gaps and islands).

    Rows are ordered by `timestamp`, which must be unique within a key. Each run has `first_time`,
    `last_time`, `n_rows`, the `value_cols` of its first row, and `is_first` and `is_last` flags marking
    the key's first and last runs. `continues_run` tests whether a run extends the preceding one, whose
    `last_time` and `value_cols` are available in the `previous` struct.
    """
    single_row_runs = df.select(
        *keys,
        *value_cols,
        epoch_day("timestamp").alias("_slice"),
        expr("timestamp AS first_time"),
        expr("timestamp AS last_time"),
        expr("1 AS n_rows"),
    )
    partial_runs = materialize(
        _merge_partial_runs(
            single_row_runs, [*keys, "_slice"], value_cols, continues_run
        ).drop("_slice")
    )
    boundary_runs = _merge_partial_runs(
        partial_runs.filter("is_first OR is_last"),
        keys,
        value_cols,
        col("is_first") & continues_run,
    )
    return partial_runs.filter("NOT (is_first OR is_last)").unionByName(boundary_runs)


def _merge_partial_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    continues_run: Column,
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy("first_time")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs_with_neighbours = partial_runs.repartition(*keys).withColumns(
        {
            "previous": lag(struct("last_time", *value_cols)).over(key_window),
            "_next_time": lead("first_time").over(key_window),
        }
    )
    return (
        runs_with_neighbours.withColumn(
            "_run", F.sum(when(continues_run, 0).otherwise(1)).over(running_window)
        )
        .groupBy(*keys, "_run")
        .agg(
            expr("min(first_time) AS first_time"),
            expr("max(last_time) AS last_time"),
            expr("sum(n_rows) AS n_rows"),
            expr("bool_or(previous IS NULL) AS is_first"),
            expr("bool_or(_next_time IS NULL) AS is_last"),
            *(min_by(name, "first_time").alias(name) for name in value_cols),
        )
        .drop("_run")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    slice_by: Column,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the cumulative sum of `amount` per key, including the current row.

    Keys must be non-null, and `slice_by` must be non-decreasing in `order`. `df` is read twice.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sliced = df.withColumn("_slice", slice_by)
    slice_offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.sum(amount).alias("_total"))
        .select(
            *keys,
            "_slice",
            coalesce(F.sum("_total").over(preceding_window), lit(0)).alias("_before"),
        )
    )
    return (
        sliced.join(hint_shuffle_join(slice_offsets), [*keys, "_slice"])
        .withColumn(output_col, col("_before") + F.sum(amount).over(running_window))
        .drop("_slice", "_before")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    offsets: tuple[int, int],
    output_col: str,
) -> DataFrame:
    """As-of join on `keys`, adding the matching right row as the struct `output_col`. Drop unmatched left rows.

    The match is the first right `timestamp` found when searching from `offsets[0]` to `offsets[1]`
    seconds after the left row's `time_col`: `(0, -60)` takes the latest in the previous minute, and
    `(0, 60)` the earliest in the next. Both sides are unioned and sorted, so no candidate pairs are
    generated. Each right row is replicated to every day slice in which it could match.
    """
    start_offset, end_offset = offsets
    direction = 1 if end_offset <= start_offset else -1
    sort_time = col("_moment")
    day = floor(sort_time / DAY_SECONDS)
    tolerance = abs(end_offset - start_offset)

    left_sliced = left.withColumn(
        "_moment", (unix_seconds(time_col) + start_offset) * direction
    ).withColumn("_slice", day)
    right_sliced = right.select(
        *keys,
        (unix_seconds("timestamp") * direction).alias("_moment"),
        struct(*(column for column in right.columns if column not in keys)).alias(
            "_offer"
        ),
    ).withColumn(
        "_slice", explode(sequence(day, floor((sort_time + tolerance) / DAY_SECONDS)))
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_moment", isnull("_offer"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        left_sliced.unionByName(right_sliced, allowMissingColumns=True)
        .withColumn(output_col, F.last("_offer", ignorenulls=True).over(running_window))
        .filter(
            isnull("_offer")
            & (
                sort_time - unix_seconds(f"{output_col}.timestamp") * direction
                <= tolerance
            )
        )
        .drop("_moment", "_slice", "_offer")
    )
