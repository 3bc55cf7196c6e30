"""Helpers for comparing Spark results with the SQL definitions, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wakeline.definitions import SqlDefinitions

DEFINITIONS = SqlDefinitions()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return pa.table(connection.sql(statement))


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition `name` and return its result."""
    return run_sql(DEFINITIONS.statement(name), data_dir)


def to_arrow(df: DataFrame) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps to match DuckDB."""
    table = df.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to a pandas DataFrame with timezone-naive UTC timestamps."""
    return to_arrow(df).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match. Floats are compared with a tolerance; null does not equal NaN."""
    actual, expected = (
        _sort_table(to_arrow(data) if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.schema.names:
        mismatch_mask = ~_equality_mask(actual[name], expected[name])
        if mismatch_mask.any():
            actual_sample, expected_sample = (
                table.filter(mismatch_mask).slice(0, 2).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{mismatch_mask.sum()} rows differ in {name}:\n{actual_sample}\ninstead of\n{expected_sample}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _equality_mask(a: pa.ChunkedArray, b: pa.ChunkedArray) -> np.ndarray:
    nulls_match = a.is_null().to_numpy() == b.is_null().to_numpy()
    if pa.types.is_floating(a.type):
        return nulls_match & np.isclose(
            a.to_numpy(), b.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
    return nulls_match & pc.equal(a, b).fill_null(True).to_numpy().astype(bool)
