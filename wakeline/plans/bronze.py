"""Bronze layer: all raw reports, with typed columns and parsed timestamps."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.evaluation import pushdown_barrier
from wakeline.functions.times import REPORT_TIME_PATTERN, parse_utc
from wakeline.schemas import BRONZE_SCHEMA
from wakeline.sources.feed_csv import read_feed
from wakeline.storage.table import DEFAULT_FORMAT, Table


def to_bronze(feed: DataFrame) -> DataFrame:
    """Parse the report timestamp. Malformed timestamps become null; no rows are dropped."""
    return feed.withColumn(
        "timestamp", pushdown_barrier(parse_utc("timestamp", REPORT_TIME_PATTERN))
    )


def build_bronze(
    spark: SparkSession,
    raw_path: str,
    bronze_path: str,
    table_format: str = DEFAULT_FORMAT,
) -> Table:
    """Overwrite the bronze table with the reports from the raw CSV files."""
    bronze = Table(spark, bronze_path, BRONZE_SCHEMA, table_format)
    bronze.overwrite(to_bronze(read_feed(spark, raw_path)))
    return bronze
