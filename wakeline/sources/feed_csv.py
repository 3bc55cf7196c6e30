"""Reader for the raw CSV feed. Fields map to schema columns by position.

Line 1 of a file is always treated as the header, and lines with no character above U+0020 are skipped as
blank. Every other line produces a row, even if malformed: missing and unparseable fields are null, and extra
fields are dropped. Batch files, streams and the line archive are all parsed by `parse_data_lines`.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, from_csv, isnotnull, when, xxhash64

from wakeline.functions.evaluation import pushdown_barrier
from wakeline.schemas import FEED_SCHEMA, STRING, build_schema

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fields may be double-quoted, with embedded quotes escaped by doubling.
CSV_DIALECT = {"mode": "PERMISSIVE", "quote": '"', "escape": '"'}

# Files in a `line_range=<number>` partition are chunks of a larger file. Only range 0 has a header.
LINE_RANGE = "line_range"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read reports from a single CSV file, or recursively from a directory."""
    return parse_files(spark.read.text(path, recursiveFileLookup=True)).select(
        FEED_SCHEMA.names
    )


def parse_files(raw_lines: DataFrame) -> DataFrame:
    """Drop headers and apply `parse_data_lines` to a batch or stream taken directly from Spark's text reader.

    Spark's CSV reader would treat the first report as the header if line 1 is blank, and no built-in function
    identifies a file's first line. An Arrow UDF does so instead, receiving only a path hash per line, not the text.
    """
    path = col("_metadata.file_path")
    is_continuation = path.rlike(f"/{LINE_RANGE}=[1-9][0-9]*/[^/]+$")
    first_split_hash = when(
        (col("_metadata.file_block_start") == 0) & ~is_continuation, xxhash64(path)
    )
    is_header = arrow_udf(_flag_file_starts, "boolean").asNondeterministic()(
        first_split_hash
    )
    lines = (
        raw_lines.withColumn("is_header", is_header)
        .filter("NOT is_header")
        .drop("is_header")
    )
    return parse_data_lines(lines.withColumnRenamed("value", "line_text"))


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add the feed columns parsed from `line_text`.

    Also adds `is_damaged`, which is true for rows with missing, extra or unparseable fields.
    """
    options = CSV_DIALECT | {"columnNameOfCorruptRecord": "damaged_text"}
    parsed_fields = from_csv(
        "line_text", build_schema(FEED_SCHEMA, damaged_text=STRING).toDDL(), options
    )
    return (
        lines.filter(col("line_text").rlike(r"[^\x00-\x20]"))
        .withColumn("cells", pushdown_barrier(parsed_fields))
        .select(*lines.columns, "cells.*")
        .withColumn("is_damaged", isnotnull("damaged_text"))
        .drop("damaged_text")
    )


def _flag_file_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    prev_hash = pa.nulls(1, pa.int64())
    for path_hashes in batches:
        shifted = pa.concat_arrays([prev_hash, path_hashes])
        yield pc.coalesce(
            pc.not_equal(path_hashes, shifted[:-1]), path_hashes.is_valid()
        )
        prev_hash = shifted[-1:]
