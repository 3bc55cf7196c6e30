"""Quarantine for raw lines that ingestion would silently corrupt or drop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_csv,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    when,
)

from wakeline.plans.bronze import to_bronze
from wakeline.schemas import BRONZE_SCHEMA, FEED_SCHEMA, LONG, STRING, build_schema
from wakeline.sources.feed_csv import CSV_DIALECT
from wakeline.sources.line_archive import parse_lines
from wakeline.storage.scratch import materialized
from wakeline.storage.table import DEFAULT_FORMAT, Table

ACCEPTED_SCHEMA = build_schema(BRONZE_SCHEMA, file_name=STRING, line_no=LONG)
QUARANTINE_SCHEMA = build_schema(
    file_name=STRING, line_no=LONG, reason=STRING, column_name=STRING, line_text=STRING
)

_QUOTED_CELL_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"'
_STRING_FEED_SCHEMA = build_schema(**dict.fromkeys(FEED_SCHEMA.names, STRING))
_NUMERIC_COLUMNS = [field.name for field in FEED_SCHEMA if field.dataType != STRING]


def quarantine_lines(
    lines: DataFrame,
    accepted_path: str,
    quarantine_path: str,
    table_format: str = DEFAULT_FORMAT,
) -> tuple[Table, Table]:
    """Write each data line to exactly one table: the typed accepted table or the quarantine table."""
    spark = lines.sparkSession
    accepted = Table(spark, accepted_path, ACCEPTED_SCHEMA, table_format)
    quarantined = Table(spark, quarantine_path, QUARANTINE_SCHEMA, table_format)
    is_invalid = expr("is_damaged OR timestamp IS NULL OR mmsi IS NULL")
    parsed = to_bronze(parse_lines(lines)).withColumn(
        "line_text", when(is_invalid, col("line_text"))
    )
    with materialized(parsed) as parsed:
        accepted.overwrite(parsed.filter(~is_invalid).select(ACCEPTED_SCHEMA.names))
        quarantined.overwrite(_diagnose_invalid_lines(parsed.filter(is_invalid)))
    return accepted, quarantined


def _diagnose_invalid_lines(invalid_lines: DataFrame) -> DataFrame:
    """Identify each line's first error by comparing its raw string fields with the parsed values."""
    unparseable_columns = [
        when(isnull(name) & isnotnull(f"cells.{name}"), name)
        for name in _NUMERIC_COLUMNS
    ]
    error = (
        when(
            _cell_count() != len(FEED_SCHEMA),
            _error_struct("cell_count", lit(None).cast(STRING)),
        )
        .when(isnull("timestamp"), _error_struct("bad_timestamp", lit("timestamp")))
        .when(isnull("cells.mmsi"), _error_struct("missing_mmsi", lit("mmsi")))
        .otherwise(_error_struct("bad_number", coalesce(*unparseable_columns)))
    )
    return (
        invalid_lines.withColumn(
            "cells", from_csv("line_text", _STRING_FEED_SCHEMA.toDDL(), CSV_DIALECT)
        )
        .withColumn("fault", error)
        .select("file_name", "line_no", "fault.*", "line_text")
    )


def _cell_count() -> Column:
    return (
        regexp_count(regexp_replace("line_text", _QUOTED_CELL_PATTERN, ""), lit(","))
        + 1
    )


def _error_struct(reason: str, column_name: Column) -> Column:
    return struct(lit(reason).alias("reason"), column_name.alias("column_name"))
