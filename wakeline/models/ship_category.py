"""Predict the ship category from size and movement features for vessels with no usable ship type."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    stddev_pop,
    when,
)

from wakeline.functions.measures import is_stationary, is_under_way, valid_or_null
from wakeline.functions.ship_types import (
    CATEGORIES,
    OTHER,
    ship_category,
    ship_type_code,
)
from wakeline.models.training import (
    SEED,
    feature_array,
    is_held_out,
    build_training_set,
    with_feature_vector,
)
from wakeline.storage.scratch import materialize

_CLASSES = sorted(CATEGORIES)
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": _CLASSES}}


def predict_categories(silver: DataFrame) -> DataFrame:
    """Return each vessel's most frequently reported category, if any, and its random forest prediction."""
    vessels = materialize(_build_vessel_features(silver))
    labelled = vessels.filter("label IS NOT NULL AND NOT held_out").withMetadata(
        "label", _LABEL_METADATA
    )
    if n_training := labelled.count():
        classifier = RandomForestClassifier(
            numTrees=40, maxDepth=8, minInstancesPerNode=2, seed=SEED
        )
        model = classifier.fit(build_training_set(labelled, ["mmsi"], n_training))
        predictions = model.transform(with_feature_vector(vessels))
    else:
        predictions = vessels.withColumn("prediction", lit(_CLASSES.index(OTHER)))
    return predictions.select(
        "mmsi",
        _class_name("label").alias("known_category"),
        "held_out",
        _class_name("prediction").alias("predicted_category"),
    )


def _build_vessel_features(silver: DataFrame) -> DataFrame:
    length, width = (
        avg(when(col(dim).between(1, 500), col(dim))) for dim in ("length", "width")
    )
    draught = valid_or_null("draught")
    cruising_speed = when(is_under_way(), col("sog"))
    features = [
        length,
        width,
        length / width,
        avg(draught),
        avg(draught) / length,
        stddev_pop(draught),
        avg(cruising_speed),
        stddev_pop(cruising_speed),
        F.max(cruising_speed),
        *(
            avg(flag.cast("int"))
            for flag in (
                is_stationary(),
                isnotnull("imo"),
                col("type_of_mobile") == "Class A",
            )
        ),
    ]
    class_counts = array(*(count_if(col("stated") == name) for name in _CLASSES))
    return (
        silver.withColumn(
            "stated", when(ship_type_code().between(1, 99), ship_category())
        )
        .groupBy("mmsi")
        .agg(
            # Floating-point sums depend on row order, so round the features to keep the model deterministic.
            feature_array([F.round(feature, 5) for feature in features]).alias(
                "features"
            ),
            when(
                array_max(class_counts) > 0,
                array_position(class_counts, array_max(class_counts)) - 1,
            ).alias("label"),
        )
        .withColumn("held_out", is_held_out())
    )


def _class_name(index_col: str) -> Column:
    return get(lit(_CLASSES), col(index_col).cast("int"))
