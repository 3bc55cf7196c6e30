"""Grid-based detection of common stopping areas and similar routes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
)

from wakeline.functions.geo import position
from wakeline.functions.grid import Grid
from wakeline.functions.measures import is_stationary
from wakeline.operators.components import connected_components
from wakeline.operators.joins import Lookup, hint_shuffle_join
from wakeline.operators.similarity import find_most_similar
from wakeline.storage.scratch import materialize

BERTH_GRID = Grid(128)
FOOTPRINT_GRID = Grid(16)

# Tile width in cells. Footprints are split into tiles so that a large one is never collected into one row.
_FOOTPRINT_TILE_CELLS = 256

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = [[0, 1], [1, -1], [1, 0], [1, 1]]


def find_stopping_areas(fixes: DataFrame, min_vessels: int = 2) -> DataFrame:
    """Detect harbours and anchorages by clustering adjacent cells with at least `min_vessels` stationary vessels.

    Each area is identified by its lowest-ID cell, as `area_y` and `area_x`. Areas may cross the antimeridian.
    """
    grid, point = BERTH_GRID, position()
    cell_id = grid.pack(
        grid.index(point.latitude), grid.wrap(grid.index(point.longitude))
    )
    vessel_cells = materialize(
        fixes.filter(is_stationary()).select(cell_id.alias("cell"), "mmsi").distinct()
    )
    vessel_counts = vessel_cells.groupBy("cell").agg(count("*").alias("n_vessels"))
    dense_cells = materialize(vessel_counts.filter(col("n_vessels") >= min_vessels))

    cell_y, cell_x = grid.unpack(col("cell"))
    offset = col("step")
    edges = (
        dense_cells.withColumn("step", explode(lit(_NEIGHBOUR_OFFSETS)))
        .select(
            col("cell").alias("a"),
            grid.pack(cell_y + offset[0], grid.wrap(cell_x + offset[1])).alias("b"),
        )
        .join(hint_shuffle_join(dense_cells.selectExpr("cell AS b")), "b", "semi")
    )
    components = hint_shuffle_join(connected_components(edges).toDF("cell", "area"))
    cells = materialize(
        dense_cells.join(components, "cell", "left").withColumn(
            "area", coalesce("area", "cell")
        )
    )
    area_sizes = (
        Lookup(cells, "cell")
        .join_to(vessel_cells)
        .groupBy("area")
        .agg(
            count_distinct("cell").alias("area_cells"),
            count_distinct("mmsi").alias("area_vessels"),
        )
    )
    cells_with_sizes = Lookup(materialize(area_sizes), "area").join_to(cells)
    area_y, area_x = grid.unpack(col("area"))
    return cells_with_sizes.select(
        cell_y.alias("cell_y"),
        cell_x.alias("cell_x"),
        "n_vessels",
        area_y.alias("area_y"),
        area_x.alias("area_x"),
        "area_cells",
        "area_vessels",
    )


def find_similar_routes(
    fixes: DataFrame, min_cells: int = 10, min_similarity: float = 0.5
) -> DataFrame:
    """Match each vessel to another with a similar footprint (the set of grid cells it visited).

    The search is approximate, but the returned `similarity` is the pair's exact Jaccard index.
    """
    tile = FOOTPRINT_GRID.tile(col("cell"), _FOOTPRINT_TILE_CELLS)
    footprints = (
        fixes.select(
            col("mmsi").alias("set_id"),
            FOOTPRINT_GRID.cell_id(position()).alias("cell"),
        )
        .distinct()
        .groupBy("set_id", tile.alias("chunk"))
        .agg(collect_list("cell").alias("items"))
    )
    return find_most_similar(footprints, min_cells, min_similarity).toDF(
        "mmsi", "n_cells", "similar_mmsi", "similarity"
    )
