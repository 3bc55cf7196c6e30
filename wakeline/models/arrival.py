"""Predict the remaining time to the next port (ETA) for vessels under way."""

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, when

from wakeline.functions.geo import bearing, distance_nm, position, wrap_degrees
from wakeline.functions.measures import MIN_UNDER_WAY_KNOTS, valid_or_null
from wakeline.functions.times import DAY_SECONDS, HOUR_SECONDS, seconds_between
from wakeline.models.training import (
    SEED,
    feature_array,
    is_held_out,
    build_training_set,
    with_feature_vector,
)
from wakeline.operators.joins import Lookup
from wakeline.ports.voyages import get_voyage_legs
from wakeline.storage.scratch import materialize
from wakeline.tracks.fixes import is_sailed

_ASSUMED_KNOTS = 10.0
_BERTHING_SECONDS = 120.0


def predict_arrivals(
    fixes: DataFrame, voyages: DataFrame, ports: DataFrame
) -> DataFrame:
    """Return the actual and predicted seconds to arrival for each fix on a voyage of at most one day.

    The baseline (`first_guess`) assumes a direct route at the current speed. A regression tree learns a
    correction factor from the destination port and the data the vessel had reported up to that fix.
    """
    short_voyages = voyages.filter(
        seconds_between("departure", "arrival") <= DAY_SECONDS
    )
    examples = materialize(_build_fix_features(fixes, short_voyages, ports))
    labelled = examples.filter("NOT held_out").withColumn(
        "label", expr("ln(remaining_seconds / first_guess)")
    )
    if n_training := labelled.count():
        tree = DecisionTreeRegressor(maxDepth=8, minInstancesPerNode=30, seed=SEED)
        model = tree.fit(
            build_training_set(labelled, ["mmsi", "timestamp"], n_training)
        )
        corrected = expr("first_guess * exp(prediction)")
        predictions = model.transform(with_feature_vector(examples)).withColumn(
            "predicted_seconds", corrected
        )
    else:
        predictions = examples.withColumn("predicted_seconds", lit(0.0))
    return predictions.select(
        "mmsi",
        "timestamp",
        "to_port_id",
        "remaining_seconds",
        "held_out",
        "predicted_seconds",
    )


def _build_fix_features(
    fixes: DataFrame, voyages: DataFrame, ports: DataFrame
) -> DataFrame:
    destinations = ports.selectExpr(
        "port_id AS to_port_id", "struct(latitude, longitude, radius_nm) AS goal"
    )
    voyages_with_destination = Lookup(destinations, "to_port_id").join_to(voyages)
    speed = coalesce(valid_or_null("sog"), when(is_sailed(), col("leg_knots")))
    remaining_nm = greatest(
        distance_nm(position(), position("goal")) - col("goal.radius_nm"), lit(0.0)
    )
    baseline_knots = when(col("speed") >= MIN_UNDER_WAY_KNOTS, col("speed")).otherwise(
        _ASSUMED_KNOTS
    )
    course_error = F.abs(
        wrap_degrees(valid_or_null("cog") - bearing(position(), position("goal")))
    )
    features = [
        "miles_to_go",
        "speed",
        "leg_knots",
        course_error,
        seconds_between("departure", "timestamp"),
        "length",
    ]
    return (
        get_voyage_legs(fixes, voyages_with_destination)
        .filter("timestamp < arrival")
        .withColumns({"speed": speed, "miles_to_go": remaining_nm})
        .select(
            "mmsi",
            "timestamp",
            "to_port_id",
            seconds_between("timestamp", "arrival").alias("remaining_seconds"),
            is_held_out().alias("held_out"),
            (
                col("miles_to_go") / baseline_knots * HOUR_SECONDS + _BERTHING_SECONDS
            ).alias("first_guess"),
            feature_array(features).alias("features"),
        )
    )
