"""Entry points for running fleet analyses on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.dataset import Dataset
from wakeline.fleet.identity import build_vessel_history, find_identity_groups
from wakeline.fleet.shared_numbers import split_shared_mmsis
from wakeline.fleet.waters import find_similar_routes, find_stopping_areas
from wakeline.schemas import VESSEL_ATTRIBUTE_COLUMNS


def vessel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of a vessel's attributes with its validity period."""
    return build_vessel_history(
        Dataset(spark, data_dir).silver_with(*VESSEL_ATTRIBUTE_COLUMNS)
    )


def vessel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group MMSIs that are linked by shared IMO numbers."""
    return find_identity_groups(Dataset(spark, data_dir).silver_with("imo"))


def shared_mmsi_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split reports into one track per vessel, even when several vessels share an MMSI."""
    return split_shared_mmsis(
        Dataset(spark, data_dir).silver_with("sog", "cog", "callsign", "name")
    )


def stopping_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect harbours and anchorages from position reports alone."""
    return find_stopping_areas(Dataset(spark, data_dir).fixes("sog"))


def similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each vessel to another with a similar route footprint."""
    return find_similar_routes(Dataset(spark, data_dir).fixes())
