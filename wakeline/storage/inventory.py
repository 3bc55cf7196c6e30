"""Row counts, column statistics and storage metadata, read directly from stored tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, get, lit, posexplode

from wakeline.storage.files import Location
from wakeline.storage.table import Table


def get_row_counts(tables: dict[str, Table]) -> DataFrame:
    """Return `table_name` and `n_rows` for each table."""
    counts = (
        table.read().agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def build_column_manifest(tables: dict[str, Table]) -> DataFrame:
    """List every column of each table with its ordinal position and non-null count."""

    def profile_columns(name: str, df: DataFrame) -> DataFrame:
        column_names = lit(df.columns)
        totals = df.agg(
            count("*").alias("n_rows"), array(*map(count, df.columns)).alias("counts")
        )
        return totals.select(
            "n_rows", posexplode("counts").alias("place", "n_filled")
        ).select(
            lit(name).alias("table_name"),
            get(column_names, "place").alias("column_name"),
            (col("place") + 1).alias("column_no"),
            "n_rows",
            "n_filled",
        )

    return reduce(
        DataFrame.unionByName,
        (profile_columns(name, table.read()) for name, table in tables.items()),
    )


def describe_table_storage(tables: dict[str, Table], root: str) -> DataFrame:
    """Return each table's row count, file system, format and path relative to `root`."""

    def describe_table(name: str, table: Table) -> DataFrame:
        metadata = {
            "file_system": Location(table.spark, table.path).scheme(),
            "table_format": table.table_format,
            "path": table.path.removeprefix(root),
        }
        return get_row_counts({name: table}).withColumns(
            {column: lit(value) for column, value in metadata.items()}
        )

    return reduce(
        DataFrame.unionByName,
        (describe_table(name, table) for name, table in tables.items()),
    )
