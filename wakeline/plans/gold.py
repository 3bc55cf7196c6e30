"""Write, export and publish the five tables of the gold model."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline import schemas
from wakeline.concurrency import run_concurrently
from wakeline.plans import dimensions, fact
from wakeline.plans.silver import read_silver
from wakeline.storage.files import Location
from wakeline.storage.releases import Releases
from wakeline.storage.table import DEFAULT_FORMAT, Table


class GoldTable(NamedTuple):
    """A gold table's schema and the transformation that builds it from silver."""

    schema: StructType
    build: Callable[[DataFrame], DataFrame]


FACT_TABLE = "fact_ship_movements"
KEYED_FACT_TABLE = "fact_with_keys"
GOLD_MODEL = {
    "dim_ship_type_category": GoldTable(
        schemas.DIM_SHIP_TYPE_CATEGORY_SCHEMA, dimensions.dim_ship_type_category
    ),
    "dim_ship_type": GoldTable(schemas.DIM_SHIP_TYPE_SCHEMA, dimensions.dim_ship_type),
    "dim_vessel": GoldTable(schemas.DIM_VESSEL_SCHEMA, dimensions.dim_vessel),
    "dim_time": GoldTable(schemas.DIM_TIME_SCHEMA, dimensions.dim_time),
    FACT_TABLE: GoldTable(schemas.FACT_SCHEMA, fact.fact_ship_movements),
}
DIMENSION_TABLES = tuple(name for name in GOLD_MODEL if name != FACT_TABLE)


def get_gold_tables(
    spark: SparkSession, gold_path: str, table_format: str = DEFAULT_FORMAT
) -> dict[str, Table]:
    """Return the five gold tables under `gold_path`, keyed by name."""
    folder = Location(spark, gold_path)
    return {
        name: Table(spark, (folder / name).uri, model.schema, table_format)
        for name, model in GOLD_MODEL.items()
    }


def get_keyed_fact_table(
    spark: SparkSession, gold_path: str, table_format: str = DEFAULT_FORMAT
) -> Table:
    """Return the optional fact table with dimension keys. It is stored under `gold_path` but is not exported."""
    return Table(
        spark,
        (Location(spark, gold_path) / KEYED_FACT_TABLE).uri,
        schemas.KEYED_FACT_SCHEMA,
        table_format,
    )


def get_exported_tables(spark: SparkSession, gold_path: str) -> dict[str, Table]:
    """Return the plain Parquet exports, stored alongside their source tables as `<name>.parquet`."""
    return {
        name: Table(spark, f"{table.path}.parquet", table.schema, "parquet")
        for name, table in get_gold_tables(spark, gold_path).items()
    }


def write_gold(
    silver: DataFrame,
    gold_path: str,
    table_names: Sequence[str] = tuple(GOLD_MODEL),
    table_format: str = DEFAULT_FORMAT,
) -> dict[str, Table]:
    """Overwrite the given gold tables concurrently. Each scans `silver` separately, so pass a materialized table.

    If one write fails, the others still complete. When both ship type dimensions are requested, the
    categories are built afterwards from the small `dim_ship_type` table to avoid another scan of silver.
    """
    spark = silver.sparkSession
    tables = get_gold_tables(spark, gold_path, table_format)
    derived = (
        {"dim_ship_type_category"}.intersection(table_names)
        if "dim_ship_type" in table_names
        else set()
    )

    def write_table(name: str, source_df: DataFrame) -> None:
        tables[name].overwrite(GOLD_MODEL[name].build(source_df))
        if name == "dim_ship_type" and derived:
            write_table(
                *derived, tables[name].read().selectExpr("ship_type_code AS ship_type")
            )

    run_concurrently(
        spark,
        [
            partial(write_table, name, silver)
            for name in table_names
            if name not in derived
        ],
    )
    return {name: tables[name] for name in table_names}


def build_dimensions(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    table_format: str = DEFAULT_FORMAT,
) -> dict[str, Table]:
    """Rebuild the four dimension tables from the stored silver table."""
    silver = read_silver(spark, silver_path, table_format)
    return write_gold(silver, gold_path, DIMENSION_TABLES, table_format)


def build_fact(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    table_format: str = DEFAULT_FORMAT,
) -> Table:
    """Rebuild the movement fact table from the stored silver table."""
    silver = read_silver(spark, silver_path, table_format)
    return write_gold(silver, gold_path, [FACT_TABLE], table_format)[FACT_TABLE]


def build_keyed_fact(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    table_format: str = DEFAULT_FORMAT,
) -> Table:
    """Rebuild the keyed fact table from the stored silver table."""
    table = get_keyed_fact_table(spark, gold_path, table_format)
    table.overwrite(fact.keyed_fact(read_silver(spark, silver_path, table_format)))
    return table


def export_gold(
    spark: SparkSession, gold_path: str, table_format: str = DEFAULT_FORMAT
) -> dict[str, Table]:
    """Export the gold tables unchanged to plain Parquet. If any table is missing, nothing is written."""
    sources = get_gold_tables(spark, gold_path, table_format)
    targets = get_exported_tables(spark, gold_path)
    source_dfs = run_concurrently(
        spark, [table.read_checked for table in sources.values()]
    )
    run_concurrently(
        spark,
        [
            partial(target.overwrite, df)
            for target, df in zip(targets.values(), source_dfs)
        ],
    )
    return targets


def publish_gold(
    silver: DataFrame,
    releases: Releases,
    version: int,
    table_format: str = DEFAULT_FORMAT,
) -> None:
    """Build all five tables as `version`, then publish them atomically.

    Readers see the previous version until then. Safe to retry after a failure: an unpublished
    version is fully rebuilt, and a published one is never modified.
    """
    if version not in releases.published():
        write_gold(silver, releases.folder(version), table_format=table_format)
        releases.publish(version)


def open_published_gold(
    releases: Releases, table_format: str = DEFAULT_FORMAT
) -> tuple[int, dict[str, Table]]:
    """Return the current version and its tables, a snapshot that later releases do not affect."""
    version = releases.current()
    return version, get_gold_tables(
        releases.spark, releases.folder(version), table_format
    )
