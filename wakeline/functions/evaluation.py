"""Optimizer barriers that prevent repeated evaluation of expensive expressions and shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, spark_partition_id


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown through `expr` without changing its value. Use at the top level of a projection.

    Spark pushes a filter below a projection by inlining the expression once per reference.
    It cannot push a filter below a generator, so the value is wrapped in one.
    """
    return explode(array(expr))


def repartition_for_reuse(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` so that several branches of a plan can reuse the shuffle.

    Spark reuses an exchange only between branches that need the same columns and rows. The always-true
    filter references every column, which blocks column pruning, and no predicate can be pushed past it.
    """
    return df.repartition(*keys).filter(
        (spark_partition_id() >= 0) | (F.hash(*df.columns) == 0)
    )
