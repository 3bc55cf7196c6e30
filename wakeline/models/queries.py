"""Entry points that train and apply each model on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.dataset import Dataset
from wakeline.models.anomalies import score_anomalies
from wakeline.models.arrival import predict_arrivals
from wakeline.models.behaviour import cluster_vessel_days
from wakeline.models.fishing import score_fishing
from wakeline.models.positions import predict_positions
from wakeline.models.ship_category import predict_categories
from wakeline.models.traffic import forecast_traffic
from wakeline.ports.calls import find_port_calls
from wakeline.ports.voyages import find_voyages
from wakeline.storage.scratch import materialize


def ship_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vessel's category from its size and movement."""
    columns = (
        "type_of_mobile",
        "sog",
        "imo",
        "ship_type",
        "width",
        "length",
        "draught",
    )
    return predict_categories(Dataset(spark, data_dir).silver_with(*columns))


def fishing_activity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of fishing activity at each fix of a fishing vessel."""
    return score_fishing(
        Dataset(spark, data_dir).fixes(
            "navigational_status", "rot", "sog", "cog", "ship_type"
        )
    )


def arrival_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the remaining time to the next port for each vessel under way."""
    dataset = Dataset(spark, data_dir)
    fixes = materialize(dataset.fixes("sog", "cog", "length"))
    return predict_arrivals(
        fixes, find_voyages(find_port_calls(fixes, dataset.ports())), dataset.ports()
    )


def position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each moving vessel's position about 15 minutes ahead."""
    return predict_positions(Dataset(spark, data_dir).fixes("sog", "cog"))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the final week's hourly traffic per category from the preceding weeks."""
    dataset = Dataset(spark, data_dir)
    return forecast_traffic(dataset.silver_with("ship_type"), dataset.period())


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vessel-days by operating pattern."""
    return cluster_vessel_days(Dataset(spark, data_dir).fixes("sog"))


def track_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vessel-days by how far their speeds and courses deviate from the local norm."""
    return score_anomalies(Dataset(spark, data_dir).fixes("sog", "cog", "ship_type"))
