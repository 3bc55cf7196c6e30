"""Detect fishing activity from a fishing vessel's movement, regardless of its reported status."""

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from wakeline.functions.geo import wrap_degrees
from wakeline.functions.measures import FISHING_STATUS, valid_or_null
from wakeline.functions.ship_types import ship_category
from wakeline.models.training import (
    SEED,
    feature_array,
    is_held_out,
    build_training_set,
    with_feature_vector,
)
from wakeline.storage.scratch import materialize
from wakeline.tracks.fixes import knots_between, with_legs

OTHER_STATUSES = ("under way using engine", "moored", "at anchor")


def score_fishing(fixes: DataFrame) -> DataFrame:
    """Return the status-derived label and a movement-only fishing score for each fix of a fishing vessel."""
    examples = materialize(
        _build_fix_features(fixes.filter(ship_category() == "Fishing"))
    )
    labelled = examples.filter("is_fishing IS NOT NULL AND NOT held_out").selectExpr(
        "*", "double(is_fishing) AS label"
    )
    class_sizes = [n_rows for _, n_rows in labelled.groupBy("label").count().collect()]
    if len(class_sizes) == 2:
        # With 0/1 labels, each leaf's mean is the fraction of its fixes labelled as fishing.
        forest = RandomForestRegressor(
            numTrees=20, maxDepth=6, minInstancesPerNode=5, seed=SEED
        )
        model = forest.fit(
            build_training_set(labelled, ["mmsi", "timestamp"], sum(class_sizes))
        )
        scored = model.transform(with_feature_vector(examples)).withColumnRenamed(
            "prediction", "fishing_score"
        )
    else:
        scored = examples.withColumn("fishing_score", lit(0.5))
    return scored.select("mmsi", "timestamp", "is_fishing", "held_out", "fishing_score")


def _build_fix_features(fixes: DataFrame) -> DataFrame:
    """Build per-fix labels and features that indicate towed gear: low, steady speed, frequent turns, little headway."""
    status = col("navigational_status")
    turns = [
        F.abs(wrap_degrees(expr(f"cog - {neighbour}.cog")))
        for neighbour in ("previous", "next")
    ]
    features = [
        "sog",
        "previous.sog",
        "next.sog",
        "leg_knots",
        knots_between("previous", "next"),
        *turns,
        F.abs("rot"),
    ]
    cleaned_fixes = fixes.withColumns(
        {name: valid_or_null(name) for name in ("sog", "cog")}
    )
    return with_legs(cleaned_fixes, carry=["sog", "cog"]).select(
        "mmsi",
        "timestamp",
        when(
            status.isin(FISHING_STATUS, *OTHER_STATUSES), status == FISHING_STATUS
        ).alias("is_fishing"),
        is_held_out().alias("held_out"),
        feature_array(features).alias("features"),
    )
