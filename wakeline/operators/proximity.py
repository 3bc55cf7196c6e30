"""Spatiotemporal proximity join for position reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    struct,
)

from wakeline.functions.evaluation import pushdown_barrier
from wakeline.functions.geo import NM_PER_DEGREE, circle_bounds, distance_nm, position
from wakeline.functions.times import add_seconds, seconds_between, time_slot
from wakeline.operators.joins import salted_join

SKEWED_CELL_ROWS = 1_000

_CELL_KEY = ("_slot", "_band", "_column")


def find_nearby_pairs(
    left: DataFrame,
    right: DataFrame,
    max_nm: float,
    max_seconds: int,
    condition: Column,
    cell_reaches: int = 5,
    crowd: int = SKEWED_CELL_ROWS,
) -> DataFrame:
    """Return pairs of left row `a` and right row `b` within both limits that meet `condition`, with `distance_nm`.

    Space and time are divided into grid cells `cell_reaches` times the size of the limits. Each left
    row is assigned to its own cell, and each right row is replicated to every cell in range. Latitude
    bands have fewer cells towards the poles and wrap at the antimeridian, so no pairs are missed
    there. `left` is read twice.
    """
    band_degrees = cell_reaches * max_nm / NM_PER_DEGREE
    slot_seconds = cell_reaches * max_seconds
    band_cosine = cos(radians((col("_band") + 0.5) * band_degrees))
    n_columns = greatest(floor(band_cosine * (360 / band_degrees)), lit(1))

    def band_index(latitude: Column) -> Column:
        return floor(latitude / band_degrees)

    def column_index(longitude: Column) -> Column:
        return floor(longitude / 360 * n_columns)

    point = position()
    left_cells = (
        left.withColumns(
            {
                "_slot": time_slot("timestamp", slot_seconds),
                "_band": band_index(point.latitude),
            }
        )
        .withColumn("_column", pmod(column_index(point.longitude), n_columns))
        .select(*_CELL_KEY, struct(left.columns).alias("a"))
    )
    bbox = circle_bounds(point, lit(max_nm))
    slot_bounds = [
        time_slot(add_seconds("timestamp", offset), slot_seconds)
        for offset in (-max_seconds, max_seconds)
    ]
    west = column_index(col("_west"))
    east = column_index(col("_east"))
    right_cells = (
        right.withColumns({"_west": bbox["west"], "_east": bbox["east"]})
        .withColumn(
            "_band",
            explode(sequence(band_index(bbox["south"]), band_index(bbox["north"]))),
        )
        .withColumn(
            "_column", explode(sequence(west, least(east, west + n_columns - 1)))
        )
        .withColumn("_column", pmod("_column", n_columns))
        .withColumn("_slot", explode(sequence(*slot_bounds)))
        .select(*_CELL_KEY, struct(right.columns).alias("b"))
    )
    return (
        salted_join(left_cells, right_cells, _CELL_KEY, crowd)
        .filter(
            condition
            & (F.abs(seconds_between("a.timestamp", "b.timestamp")) <= max_seconds)
        )
        .select(
            "a",
            "b",
            pushdown_barrier(distance_nm(position("a"), position("b"))).alias(
                "distance_nm"
            ),
        )
        .filter(col("distance_nm") <= max_nm)
    )
