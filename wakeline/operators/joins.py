"""Helpers for size-checked broadcast joins, skewed joins and null-safe joins.

By default, Spark chooses what to broadcast using estimates from compressed file sizes, which can be
off by a factor of twenty. Joins on growing tables use these helpers to set the strategy explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wakeline.functions.names import quoted_col, unique_column_name
from wakeline.storage.scratch import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
LOOKUPS_PER_TASK = 1_000_000


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast. Use when both tables can grow."""
    return rows.hint("merge")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if the measured size is within the limit, otherwise a sort-merge join."""
    return (
        broadcast(rows)
        if measure_bytes(rows) <= BROADCAST_LIMIT_BYTES
        else hint_shuffle_join(rows)
    )


def measure_bytes(rows: DataFrame) -> int:
    """Scan `rows` and return the total uncompressed size in bytes."""
    return rows.agg(F.sum(row_bytes(rows))).first()[0] or 0


def row_bytes(rows: DataFrame) -> Column:
    """Return the uncompressed size of each row in bytes."""
    return lit(
        sum(_value_bytes(col(field.name), field.dataType) for field in rows.schema)
    )


def _value_bytes(value: Column, kind: DataType) -> Column | int:
    """Estimate a value's size as one 8-byte word plus any nested or variable-length contents."""
    if isinstance(kind, StructType):
        return 8 + sum(
            _value_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType):
        content_bytes = aggregate(
            value, lit(0), lambda acc, item: acc + _value_bytes(item, kind.elementType)
        )
    elif isinstance(kind, StringType | BinaryType):
        content_bytes = octet_length(value)
    else:
        return 8
    return 8 + coalesce(content_bytes, lit(0))


class Lookup:
    """A lookup table with few rows per key, for joining to DataFrames that may have skewed keys.

    The table is measured once. If small, it is broadcast; otherwise the join shuffles and salts skewed
    keys. Measuring scans the table, so materialize it if it is expensive to compute, or pass a
    guaranteed upper bound on its size as `max_bytes`.
    """

    def __init__(self, table: DataFrame, *keys: str, max_bytes: float | None = None):
        self._table, self._keys = table, list(keys)
        self._is_small = (
            measure_bytes(table) if max_bytes is None else max_bytes
        ) <= BROADCAST_LIMIT_BYTES

    def join_to(
        self, rows: DataFrame, how: str = "inner", same_keys: DataFrame | None = None
    ) -> DataFrame:
        """Add the lookup table's columns to `rows` with an `inner` or `left` join. See `salted_join`."""
        if self._is_small:
            return rows.join(broadcast(self._table), self._keys, how)
        return salted_join(
            rows, self._table, self._keys, LOOKUPS_PER_TASK, how, same_keys
        )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    crowd: int,
    how: str = "inner",
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Perform an `inner` or `left` join, limiting each task to roughly `crowd` left rows per key.

    For skewed keys, left rows are salted and right rows are replicated for each salt. Spark's built-in
    skew handling is based on bytes, so it misses keys with little input but many matches, and it skips
    joins that directly follow an aggregation. `left` is read twice unless `same_keys` provides a
    narrower table from which to count its keys.
    """
    keys, n_salts_col, salt_col = (
        list(keys),
        unique_column_name(left, "_n_salts"),
        unique_column_name(left, "_salt"),
    )
    salt_counts = (
        (left if same_keys is None else same_keys)
        .groupBy(keys)
        .agg(ceil(count("*") / crowd).alias(n_salts_col))
    )
    skewed_keys = materialize(salt_counts.filter(col(n_salts_col) > 1))
    if skewed_keys.isEmpty():
        return left.join(hint_shuffle_join(right), keys, how)
    skewed_keys = broadcast_if_small(skewed_keys)

    def with_salt(rows: DataFrame, salt_expr: Column) -> DataFrame:
        return (
            join_null_safe(rows, skewed_keys, keys, "left")
            .withColumn(salt_col, salt_expr)
            .drop(n_salts_col)
        )

    n_salts = coalesce(n_salts_col, lit(1))
    hashable_cols = [
        quoted_col(name)
        for name, dtype in left.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # Hashing the partition ID spreads even identical rows across salts and is stable across task retries.
    salted_left = with_salt(
        left, pmod(xxhash64(spark_partition_id(), *hashable_cols), n_salts)
    )
    replicated_right = with_salt(right, explode(sequence(lit(0), n_salts - 1)))
    return salted_left.join(
        hint_shuffle_join(replicated_right), [*keys, salt_col], how
    ).drop(salt_col)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe `inner`, `left`, `semi` or `anti` join on `keys`, without duplicating key columns."""
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    joined = left.join(renamed, [equal_null(key, f"_right_{key}") for key in keys], how)
    return joined.drop(*(f"_right_{key}" for key in keys))
