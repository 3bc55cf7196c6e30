"""Context manager for temporary Spark session config overrides."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def configured(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Apply config overrides and unset them on exit. Use only for keys the shared session leaves at their defaults."""
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)
