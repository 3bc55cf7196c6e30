"""Cluster vessel-days into operating patterns such as idling, low-speed work or shuttling."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from wakeline.functions.measures import is_stationary, is_valid
from wakeline.models.training import SEED, build_training_set, with_feature_vector
from wakeline.plans.silver import with_report_date
from wakeline.storage.scratch import materialize

_VESSEL_DAY_KEY = ["mmsi", "report_date"]
_FEATURE_COLUMNS = ("mean_sog", "stddev_sog", "still_share")

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9


def cluster_vessel_days(
    fixes: DataFrame, n_clusters: int = 6, min_fixes: int = 10
) -> DataFrame:
    """Return each vessel-day's speed features and its k-means cluster, fitted on standardized features."""
    vessel_days = materialize(
        with_report_date(fixes.filter(is_valid("sog")))
        .groupBy(_VESSEL_DAY_KEY)
        .agg(
            count("*").alias("n_fixes"),
            avg("sog").alias("mean_sog"),
            stddev_pop("sog").alias("stddev_sog"),
            avg(is_stationary().cast("int")).alias("still_share"),
        )
        .filter(col("n_fixes") >= min_fixes)
        .drop("n_fixes")
    )
    moments = [array(avg(feature), stddev_pop(feature)) for feature in _FEATURE_COLUMNS]
    n_days, *feature_stats = vessel_days.agg(count("*"), *moments).first()
    scaled_features = [
        (col(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats)
        if n_days and stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return vessel_days.withColumn("cluster_id", lit(0))
    examples = vessel_days.withColumn("features", array(*scaled_features))
    k_means = KMeans(
        k=n_clusters, maxIter=40, tol=1e-3, seed=SEED, predictionCol="cluster_id"
    )
    return (
        k_means.fit(build_training_set(examples, _VESSEL_DAY_KEY, n_days))
        .transform(with_feature_vector(examples))
        .drop("features")
    )
