"""Detect vessel-days whose movement is anomalous for the vessel's category and area."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    log2,
    struct,
    when,
)

from wakeline.functions.geo import position
from wakeline.functions.grid import Grid
from wakeline.functions.measures import (
    STATIONARY_THRESHOLD_KNOTS,
    is_under_way,
    is_valid,
)
from wakeline.functions.ship_types import ship_category
from wakeline.operators.joins import Lookup
from wakeline.plans.silver import with_report_date
from wakeline.storage.scratch import materialize

_VESSEL_DAY_KEY = ["mmsi", "report_date"]
_AREA_GRID = Grid(8)
_CONTEXT_KEY = ("cell", "category")
_SPEED_BAND_EDGES = (STATIONARY_THRESHOLD_KNOTS, 2, 5, 9, 14, 20, 28, 40)
_N_SECTORS = 8
_N_MOTION_BINS = (len(_SPEED_BAND_EDGES) + 1) * (_N_SECTORS + 1)

# Smoothing strength: in each cell, the category-wide prior has the weight of this many vessels.
_PRIOR_VESSELS = 2.0
_UNUSUAL_THRESHOLD = 0.005


def score_anomalies(fixes: DataFrame) -> DataFrame:
    """Score how far each vessel-day deviates from other vessels of its category in the same grid cells.

    Fixes are assigned to motion bins (`manner`) by speed band and course sector. A fix's surprisal is
    -log2 of its bin's probability in its cell. `anomaly_score` is the day's mean surprisal,
    `unusual_share` is the fraction of fixes in very rare bins, and `latitude` and `longitude` are the
    centre of the cell with the highest surprisal.
    """
    visits = materialize(_aggregate_visits(fixes))
    # Exclude the vessel's own weight (leave-one-out) so it cannot make its own behaviour look normal.
    peer_weight = greatest(expr("votes - own_votes"), lit(0.0))
    probability = (peer_weight + col("prior") * _PRIOR_VESSELS) / (
        col("n_vessels") - 1 + _PRIOR_VESSELS
    )
    anomaly_position = _AREA_GRID.centre(col("worst.cell"))
    return (
        Lookup(materialize(_learn_motion_distribution(visits)), *_CONTEXT_KEY, "manner")
        .join_to(visits)
        .withColumns(
            {
                "surprise": -log2(probability),
                "is_unusual": probability < _UNUSUAL_THRESHOLD,
            }
        )
        .groupBy(_VESSEL_DAY_KEY)
        .agg(
            F.sum("n_fixes").alias("n_fixes"),
            expr("sum(n_fixes * surprise) / sum(n_fixes) AS anomaly_score"),
            expr("sum(if(is_unusual, n_fixes, 0)) / sum(n_fixes) AS unusual_share"),
            F.max(struct(F.round("surprise", 9), "cell")).alias("worst"),
        )
        .withColumns(anomaly_position._asdict())
        .drop("worst")
    )


def _aggregate_visits(fixes: DataFrame) -> DataFrame:
    """Count fixes per vessel-day, cell, category and motion bin.

    A vessel's weights (`vote`) sum to 1 per cell and category, regardless of how often it reports.
    """
    dimensions = {
        "cell": _AREA_GRID.cell_id(position()),
        "category": ship_category(),
        "manner": _motion_bin(),
    }
    return (
        with_report_date(fixes.filter(is_valid("sog")))
        .withColumns(dimensions)
        .groupBy(*_VESSEL_DAY_KEY, *dimensions)
        .agg(count("*").alias("n_fixes"))
        .withColumn(
            "vote",
            col("n_fixes")
            / F.sum("n_fixes").over(Window.partitionBy("mmsi", *_CONTEXT_KEY)),
        )
        .withColumn(
            "own_votes",
            F.sum("vote").over(Window.partitionBy("mmsi", *_CONTEXT_KEY, "manner")),
        )
    )


def _learn_motion_distribution(visits: DataFrame) -> DataFrame:
    """Sum the weights per cell, category and motion bin, with the bin's category-wide probability as `prior`."""
    category_weight = F.sum("votes").over(Window.partitionBy("category"))
    priors = (
        visits.groupBy("category", "manner")
        .agg(F.sum("vote").alias("votes"))
        .select(
            "category",
            "manner",
            ((col("votes") + 1 / _N_MOTION_BINS) / (category_weight + 1)).alias(
                "prior"
            ),
        )
    )
    cell_weights = (
        visits.groupBy(*_CONTEXT_KEY, "manner")
        .agg(F.sum("vote").alias("votes"))
        .withColumn("n_vessels", F.sum("votes").over(Window.partitionBy(*_CONTEXT_KEY)))
    )
    return Lookup(priors, "category", "manner").join_to(cell_weights)


def _motion_bin() -> Column:
    """Encode speed band and course sector as one bin id. Course is ignored at very low speeds, where it is noise."""
    band = sum((col("sog") >= edge).cast("int") for edge in _SPEED_BAND_EDGES)
    sector = when(
        is_under_way() & is_valid("cog"), floor(col("cog") * _N_SECTORS / 360)
    ).otherwise(_N_SECTORS)
    return band * (_N_SECTORS + 1) + sector
