"""Silver layer: cleaned, deduplicated reports with a non-null MMSI and timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.text import clean_label
from wakeline.functions.times import ETA_PATTERN, parse_utc, utc_date
from wakeline.operators.dedup import deduplicate_by_key
from wakeline.schemas import (
    BRONZE_SCHEMA,
    DATE,
    REPORT_DETAIL_COLUMNS,
    REPORT_KEY,
    SILVER_SCHEMA,
    build_schema,
)
from wakeline.storage.table import DEFAULT_FORMAT, Table

LABEL_COLUMNS = ("navigational_status", "ship_type", "cargo_type")
DATED_SILVER_SCHEMA = build_schema(SILVER_SCHEMA, report_date=DATE)


def filter_identified_reports(bronze: DataFrame) -> DataFrame:
    """Return reports with a non-null MMSI and timestamp. Positions may still be null or invalid."""
    return bronze.filter("mmsi IS NOT NULL AND timestamp IS NOT NULL")


def get_tiebreak_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the tiebreak columns needed for `columns` to match the full silver table after deduplication.

    Duplicates are ordered by their detail columns in feed order, so columns after the last requested
    one cannot affect the result and need not be read or shuffled.
    """
    source_columns = {"eta" if name == "eta_ts" else name for name in columns}
    ordinals = [
        ordinal
        for ordinal, name in enumerate(REPORT_DETAIL_COLUMNS, start=1)
        if name in source_columns
    ]
    return REPORT_DETAIL_COLUMNS[: max(ordinals, default=0)]


def clean_reports(reports: DataFrame, eta_pattern: str = ETA_PATTERN) -> DataFrame:
    """Normalise any label columns in `reports` and parse `eta`, if present, into `eta_ts`."""
    cleaned_columns = {
        name: clean_label(name) for name in LABEL_COLUMNS if name in reports.columns
    }
    if "eta" in reports.columns:
        cleaned_columns["eta_ts"] = parse_utc("eta", eta_pattern)
    return reports.withColumns(cleaned_columns)


def to_silver(
    bronze: DataFrame, prefer: Sequence = (), eta_pattern: str = ETA_PATTERN
) -> DataFrame:
    """Drop reports with null keys, then deduplicate and clean the rest.

    The duplicate that sorts first by its raw detail columns is kept, so the result does not depend on
    input order. Sort keys in `prefer` take precedence. Columns outside the bronze schema are preserved.
    """
    return clean_reports(
        deduplicate_by_key(
            filter_identified_reports(bronze),
            REPORT_KEY,
            [*prefer, *REPORT_DETAIL_COLUMNS],
        ),
        eta_pattern,
    )


def to_silver_columns(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the key and `columns` of `to_silver(bronze)` without the cost of computing every column."""
    deduplicated = deduplicate_by_key(
        filter_identified_reports(bronze), REPORT_KEY, get_tiebreak_columns(columns)
    )
    return clean_reports(deduplicated).select(*REPORT_KEY, *columns)


def with_report_date(reports: DataFrame) -> DataFrame:
    """Add `report_date`, the UTC date used to partition tables that grow over time."""
    return reports.withColumn("report_date", utc_date("timestamp"))


def read_silver(
    spark: SparkSession, path: str, table_format: str = DEFAULT_FORMAT
) -> DataFrame:
    """Read a silver table written by a full refresh, merge, correction or streaming job."""
    return Table(spark, path, SILVER_SCHEMA, table_format).read_checked()


def get_silver_table(
    spark: SparkSession, path: str, table_format: str = DEFAULT_FORMAT
) -> Table:
    """Return the refresh's silver table, partitioned by date to support partition pruning and `compact`."""
    return Table(
        spark, path, DATED_SILVER_SCHEMA, table_format, partition_by="report_date"
    )


def write_silver(
    bronze: DataFrame, silver_path: str, table_format: str = DEFAULT_FORMAT
) -> Table:
    """Overwrite the silver table with the cleaned `bronze` rows."""
    silver = get_silver_table(bronze.sparkSession, silver_path, table_format)
    silver.overwrite(with_report_date(to_silver(bronze)))
    return silver


def build_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    table_format: str = DEFAULT_FORMAT,
) -> Table:
    """Overwrite the silver table with the cleaned contents of the bronze table."""
    return write_silver(
        Table(spark, bronze_path, BRONZE_SCHEMA, table_format).read_checked(),
        silver_path,
        table_format,
    )
