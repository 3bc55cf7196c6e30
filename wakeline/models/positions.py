"""Predict the position of a moving vessel about 15 minutes ahead."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    struct,
)

from wakeline.functions.geo import (
    bearing,
    distance_nm,
    position,
    destination_point,
    wrap_degrees,
)
from wakeline.functions.grid import Grid
from wakeline.functions.measures import is_under_way, is_valid
from wakeline.functions.times import HOUR_SECONDS, seconds_between
from wakeline.models.training import is_held_out
from wakeline.operators.joins import Lookup
from wakeline.operators.sequences import asof_join
from wakeline.storage.scratch import materialize
from wakeline.tracks.fixes import FIX_COLUMNS

HORIZON_SECONDS = (900, 1_800)

_AREA_GRID = Grid(32)
_SECTOR_DEGREES = 30
_SPEED_BAND_KNOTS = 4
_MIN_EXAMPLES = 8

# Corrections are learned globally per speed band, and locally per grid cell, course sector and speed band.
_CORRECTION_KEYS = {
    "general": ["speed_band"],
    "local": ["cell", "sector", "speed_band"],
}


def predict_positions(fixes: DataFrame) -> DataFrame:
    """For each moving fix, predict the position at the vessel's first fix 15 to 30 minutes later.

    Dead reckoning is corrected by the median observed course change and distance ratio. Where a cell has
    enough examples on the same course, the correction also captures bends and harbour approaches.
    """
    fixes = materialize(fixes)
    moving = fixes.filter(is_under_way() & is_valid("cog"))
    examples = materialize(
        asof_join(
            moving,
            fixes.select(*FIX_COLUMNS),
            ["mmsi"],
            "timestamp",
            HORIZON_SECONDS,
            "target",
        )
    )
    examples = examples.withColumns(
        {
            "held_out": is_held_out(),
            "reckoned_nm": col("sog")
            * seconds_between("timestamp", "target.timestamp")
            / HOUR_SECONDS,
            "cell": _AREA_GRID.cell_id(position()),
            "sector": floor(col("cog") / _SECTOR_DEGREES),
            "speed_band": floor(col("sog") / _SPEED_BAND_KNOTS),
        }
    )
    training = examples.filter("NOT held_out")
    for name, keys in _CORRECTION_KEYS.items():
        examples = _learn_corrections(training, keys, name).join_to(examples, "left")

    course_change = coalesce("local.turn", "general.turn", lit(0.0))
    distance_ratio = coalesce("local.reach", "general.reach", lit(1.0))
    predicted = destination_point(
        position(), col("cog") + course_change, col("reckoned_nm") * distance_ratio
    )
    return examples.select(
        "mmsi",
        "timestamp",
        col("target.timestamp").alias("target_time"),
        "held_out",
        predicted.latitude.alias("predicted_latitude"),
        predicted.longitude.alias("predicted_longitude"),
    )


def _learn_corrections(
    training: DataFrame, keys: list[str], output_column: str
) -> Lookup:
    targets = {
        "turn": wrap_degrees(bearing(position(), position("target")) - col("cog")),
        "reach": distance_nm(position(), position("target")) / col("reckoned_nm"),
    }
    medians = struct(
        *(
            percentile_approx(target, 0.5, 1_000).alias(field)
            for field, target in targets.items()
        )
    )
    corrections = training.groupBy(keys).agg(
        medians.alias(output_column), count("*").alias("n_examples")
    )
    reliable_corrections = corrections.filter(col("n_examples") >= _MIN_EXAMPLES).drop(
        "n_examples"
    )
    return Lookup(materialize(reliable_corrections), *keys)
