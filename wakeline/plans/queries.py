"""Run the lakehouse jobs against a dataset directory. Jobs that write tables use a scratch lakehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from wakeline.dataset import Dataset
from wakeline.operators.joins import Lookup
from wakeline.plans import dimensions, gold
from wakeline.plans.backfill import date_contents, store_silver_by_load
from wakeline.plans.bronze import build_bronze
from wakeline.plans.comparison import COMBINED_SILVER_SCHEMA, combine_feeds
from wakeline.plans.corrections import AMENDABLE_COLUMNS, CorrectedSilver
from wakeline.plans.fact import keyed_fact
from wakeline.plans.refresh import Lakehouse, refresh, build_refresh_stages
from wakeline.plans.silver import filter_identified_reports, to_silver, write_silver
from wakeline.schemas import REPORT_KEY, SILVER_SCHEMA, VESSEL_ATTRIBUTE_COLUMNS
from wakeline.session import FORMAT_SETTING, ROOT_SETTING
from wakeline.sources.line_archive import restore_files
from wakeline.storage.compaction import compact, files_per_partition
from wakeline.storage.inventory import build_column_manifest, describe_table_storage
from wakeline.storage.scratch import materialize, create_scratch_folder
from wakeline.storage.table import DEFAULT_FORMAT, Table

_DIMENSION_IDS = {
    "dim_ship_type_category": "ship_type_category_id",
    "dim_ship_type": "ship_type_id",
    "dim_vessel": "vessel_id",
    "dim_time": "date_id",
}


def raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived CSV files and return the stored bronze table."""
    return build_bronze(
        spark,
        _restore_raw_files(spark, data_dir),
        _create_scratch_lakehouse(spark).bronze_path,
    ).read()


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze reports and return the stored silver table."""
    return (
        _stored_silver(spark, data_dir, _create_scratch_lakehouse(spark))
        .read()
        .select(SILVER_SCHEMA.names)
    )


def silver_to_gold_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dimension tables and return the row count per table and member id."""
    lake = _create_scratch_lakehouse(spark)
    tables = gold.build_dimensions(
        spark, _stored_silver(spark, data_dir, lake).path, lake.gold_path
    )
    member_dfs = (
        table.read().select(
            lit(name).alias("table_name"), col(_DIMENSION_IDS[name]).alias("member_id")
        )
        for name, table in tables.items()
    )
    return (
        reduce(DataFrame.unionByName, member_dfs)
        .groupBy("table_name", "member_id")
        .agg(count("*").alias("n_rows"))
    )


def dim_ship_type_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ship categories with their surrogate keys."""
    return dimensions.dim_ship_type_category(
        Dataset(spark, data_dir).silver_with("ship_type")
    )


def dim_ship_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ship types, each with a foreign key to its category."""
    return dimensions.dim_ship_type(Dataset(spark, data_dir).silver_with("ship_type"))


def dim_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct combination of vessel attributes with its `vessel_id`."""
    return dimensions.dim_vessel(
        Dataset(spark, data_dir).silver_with(*VESSEL_ATTRIBUTE_COLUMNS)
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension. Duplicate reports share a timestamp, so the input needs no deduplication."""
    return dimensions.dim_time(
        filter_identified_reports(Dataset(spark, data_dir).bronze())
    )


def silver_to_gold_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movement fact table and return its contents."""
    lake = _create_scratch_lakehouse(spark)
    return gold.build_fact(
        spark, _stored_silver(spark, data_dir, lake).path, lake.gold_path
    ).read()


def fact_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movement fact table with foreign keys to its dimensions."""
    return keyed_fact(Dataset(spark, data_dir).silver())


def gold_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and export the gold tables, and return a manifest of the exported columns."""
    lake = _create_scratch_lakehouse(spark)
    gold.write_gold(_stored_silver(spark, data_dir, lake).read(), lake.gold_path)
    return build_column_manifest(gold.export_gold(spark, lake.gold_path))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the archived CSV files and return the exported fact table with its `date_id`."""
    lake = _create_scratch_lakehouse(spark)
    refresh(spark, _restore_raw_files(spark, data_dir), lake)
    exports = gold.get_exported_tables(spark, lake.gold_path)
    fact = exports[gold.FACT_TABLE].read()
    time_keys = (
        exports["dim_time"]
        .read()
        .select(col("base_date_time").alias("timestamp"), "date_id")
    )
    return (
        Lookup(time_keys, "timestamp")
        .join_to(fact, "left")
        .select(*fact.columns, "date_id")
    )


def object_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the lakehouse configured on the session and return each table's storage details.

    `spark.wakeline.root` and `spark.wakeline.format` set the location and format (e.g. `s3a://ais`
    and `delta`), defaulting to a scratch folder and Parquet. See `wakeline.session` for connecting
    a session to the object store.
    """
    root = spark.conf.get(ROOT_SETTING, None) or create_scratch_folder(spark, "lake")
    lake = Lakehouse(root, spark.conf.get(FORMAT_SETTING, DEFAULT_FORMAT))
    raw_path = _restore_raw_files(spark, data_dir)
    refresh(spark, raw_path, lake)
    tables = {
        name: table
        for stage in build_refresh_stages(spark, raw_path, lake)
        for name, table in stage.outputs.items()
    }
    return describe_table_storage(tables, root)


def silver_two_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a combined silver table for both receiver networks and return its contents."""
    dataset = Dataset(spark, data_dir)
    combined = Table(
        spark, _create_scratch_lakehouse(spark).silver_path, COMBINED_SILVER_SCHEMA
    )
    combined.overwrite(
        combine_feeds(dataset.silver(), to_silver(dataset.second_bronze()))
    )
    return combined.read()


def silver_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, apply the correction notices, and return the report key, amendable columns and `correction_id`."""
    dataset = Dataset(spark, data_dir)
    lake = _create_scratch_lakehouse(spark)
    silver = CorrectedSilver(
        spark, lake.silver_path, unmatched_path=f"{lake.silver_path}_unmatched_notices"
    )
    silver.start(dataset.silver())
    silver.apply(dataset.corrections())
    return silver.table.read().select(*REPORT_KEY, *AMENDABLE_COLUMNS, "correction_id")


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and compact silver, and return per-date statistics with file counts before and after compaction."""
    table = store_silver_by_load(
        Dataset(spark, data_dir).loads(), _create_scratch_lakehouse(spark).silver_path
    )
    files_before = materialize(
        files_per_partition(table).selectExpr("report_date", "n_files AS files_before")
    )
    compact(table, REPORT_KEY)
    files_after = files_per_partition(table).selectExpr(
        "report_date", "n_files AS files_after"
    )
    return (
        date_contents(table.read())
        .join(files_before, "report_date")
        .join(files_after, "report_date")
    )


def _create_scratch_lakehouse(spark: SparkSession) -> Lakehouse:
    return Lakehouse(create_scratch_folder(spark, "lake"))


def _restore_raw_files(spark: SparkSession, data_dir: str) -> str:
    folder = create_scratch_folder(spark, "raw")
    restore_files(Dataset(spark, data_dir).csv_lines(), folder)
    return folder


def _stored_silver(spark: SparkSession, data_dir: str, lake: Lakehouse) -> Table:
    return write_silver(Dataset(spark, data_dir).bronze(), lake.silver_path)
