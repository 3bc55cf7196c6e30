"""Spark session setup and object store configuration for the jobs."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from wakeline.storage.table import DEFAULT_FORMAT

# Config keys for the root path and table format of the lakehouse that `object_store_refresh` writes.
ROOT_SETTING = "spark.wakeline.root"
FORMAT_SETTING = "spark.wakeline.format"

# Defaults for sessions created by the jobs. Settings passed to `spark-submit` take precedence.
TUNING_SETTINGS = {
    # Parquet keeps no statistics for Spark's legacy INT96 timestamps, which prevents data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Session settings required by each table format, in addition to its JARs.
FORMAT_SETTINGS = {
    "delta": {
        "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
        "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
    },
}


@dataclass(frozen=True)
class ObjectStore:
    """An S3-compatible store. Without keys, S3A uses its credential provider chain (e.g. a pod's IAM role)."""

    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True

    def __post_init__(self):
        if (self.access_key is None) != (self.secret_key is None):
            raise ValueError("Give both an access key and a secret key, or neither")

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "ObjectStore | None":
        """Build a store from the `WAKELINE_S3_*` variables, or return None if no endpoint is set."""
        if not environment.get("WAKELINE_S3_ENDPOINT"):
            return None
        return cls(
            endpoint=environment["WAKELINE_S3_ENDPOINT"],
            access_key=environment.get("WAKELINE_S3_ACCESS_KEY"),
            secret_key=environment.get("WAKELINE_S3_SECRET_KEY"),
            path_style=environment.get("WAKELINE_S3_PATH_STYLE", "true").lower()
            == "true",
        )

    def settings(self) -> dict[str, str]:
        """Return the Spark settings that point `s3a://` URIs at this store."""
        options = {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "path.style.access": str(self.path_style).lower(),
        }
        return {
            f"spark.hadoop.fs.s3a.{name}": value
            for name, value in options.items()
            if value is not None
        }


def build_session(
    app_name: str,
    store: ObjectStore | None = None,
    table_format: str = DEFAULT_FORMAT,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session configured for `store` and `table_format`. The library also works with any other session."""
    startup_conf = (
        FORMAT_SETTINGS.get(table_format, {})
        | (store.settings() if store else {})
        | dict(settings or {})
    )
    spark = (
        SparkSession.builder.appName(app_name).config(map=startup_conf).getOrCreate()
    )
    submitted_conf = spark.sparkContext.getConf()
    for key, value in TUNING_SETTINGS.items():
        if not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark
