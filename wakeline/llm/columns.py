"""Helpers made of built-in functions, which the operators share."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftrightunsigned,
    xxhash64,
)

from wakeline.functions.evaluation import pushdown_barrier
from wakeline.functions.names import unique_column_name


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """`rows` with each field of the struct `result` as a column, in place of any of the same name."""
    name = unique_column_name(rows, "result")
    held = rows.withColumn(name, pushdown_barrier(result))
    return held.withColumns(
        {field: col(name)[field] for field in held.schema[name].dataType.names}
    ).drop(name)


def sanitize_text(name: str) -> Column:
    """The text column `name`, with null as empty and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def word_count(name: str) -> Column:
    """How many runs of characters other than ASCII white space the text column `name` has. Null has none."""
    return coalesce(regexp_count(name, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def hash_fraction(*values: Column | str) -> Column:
    """A number from 0 up to 1 that looks random, but is the same whenever `values` are."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def bounded_sample(rows: DataFrame, n_rows: int, limit: int, *keys: str) -> DataFrame:
    """At most `limit` of the `n_rows` rows, picked by the hash of `keys`. Few others ever leave their task."""
    draw = hash_fraction(*keys)
    return rows.filter(draw * n_rows < 2 * limit).orderBy(draw).limit(limit)
