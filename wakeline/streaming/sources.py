"""Streaming sources that read landing directories as bronze rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, url_decode
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wakeline.plans.bronze import to_bronze
from wakeline.schemas import FEED_SCHEMA, LOADED_FEED_SCHEMA, LONG, STRING, build_schema
from wakeline.sources.feed_csv import parse_files


def landed_reports(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream reports from Parquet loads."""
    return to_bronze(
        _create_stream_reader(spark, LOADED_FEED_SCHEMA, files_per_batch).parquet(path)
    ).drop("load_date")


def landed_csv(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream reports from raw CSV files, adding the source `file_name` to each row."""
    lines_df = _create_stream_reader(
        spark, build_schema(value=STRING), files_per_batch
    ).text(path)
    encoded_name = replace("_metadata.file_name", lit("+"), lit("%2B"))
    return _parse_reports_with_file_name(
        lines_df.withColumn("file_name", url_decode(encoded_name))
    )


def read_restored_csv_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream reports from the output of `restore_files`, preserving each row's archived `file_name`."""
    lines_df = _create_stream_reader(
        spark,
        build_schema(value=STRING, file_name=STRING, line_range=LONG),
        files_per_batch,
    ).text(path)
    return _parse_reports_with_file_name(lines_df).fillna({"file_name": ""})


def _parse_reports_with_file_name(lines_df: DataFrame) -> DataFrame:
    return to_bronze(parse_files(lines_df).select(*FEED_SCHEMA.names, "file_name"))


def _create_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
