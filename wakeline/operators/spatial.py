"""Spatial joins between a large set of points and a set of shapes, implemented as equi-joins on grid cells.

Each shape is indexed under every cell it may intersect. Points are joined to the candidates in their
cell, then filtered with an exact predicate. Points are not shuffled if the index is small enough to broadcast.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    transform,
    try_divide,
)

from wakeline.functions.geo import (
    NM_PER_DEGREE,
    Position,
    circle_bounds,
    distance_nm,
    position,
)
from wakeline.operators.joins import Lookup, row_bytes
from wakeline.storage.scratch import materialize

BOX_COLUMNS = ("south", "north", "west", "east")

# Candidate cell sizes, and the index size limits used to choose between them.
_CELL_DEGREES = (1 / 16, 1 / 4, 1.0, 4.0, 20.0)
_BASE_ENTRY_BUDGET = 200_000
_ENTRIES_PER_SHAPE = 16
_ENTRY_OVERHEAD_BYTES = 24


class BoxIndex:
    """Grid index of shapes by bounding box (`BOX_COLUMNS`). The grid wraps at the antimeridian."""

    def __init__(self, shapes: DataFrame):
        self._side, max_bytes = _choose_grid(shapes)
        shape_list = collect_list(struct(shapes.columns)).alias("shapes")
        self._shapes_by_cell = Lookup(
            self._in_cells(shapes).groupBy("cell").agg(shape_list),
            "cell",
            max_bytes=max_bytes,
        )

    def around_points(self, points: DataFrame) -> DataFrame:
        """Add a `shapes` array of candidates for each point, or null if there are none. Positions must be valid."""
        return self._shapes_by_cell.join_to(
            points.withColumn("cell", self._cell_at(position())), "left"
        ).drop("cell")

    def overlapping(self, boxes: DataFrame) -> DataFrame:
        """Join rows with `BOX_COLUMNS` to each `shape` whose bounding box intersects theirs.

        Two boxes may share many cells, so pairs are deduplicated to the cell at their intersection's southwest corner.
        """
        southwest = Position(
            greatest("south", "shape.south"), greatest("west", "shape.west")
        )
        return (
            self._shapes_by_cell.join_to(self._in_cells(boxes))
            .withColumn("shape", explode("shapes"))
            .filter(
                "south <= shape.north AND shape.south <= north AND west <= shape.east AND shape.west <= east"
            )
            .filter(col("cell") == self._cell_at(southwest))
            .drop("cell", "shapes")
        )

    def _in_cells(self, boxes: DataFrame) -> DataFrame:
        south, north, west, east = (
            floor(col(bound) / self._side) for bound in BOX_COLUMNS
        )
        return (
            boxes.withColumn("_row", explode(sequence(south, north)))
            .withColumn(
                "_column",
                explode(sequence(west, least(east, west + (self._n_columns - 1)))),
            )
            .withColumn("cell", self._cell_id(col("_row"), col("_column")))
            .drop("_row", "_column")
        )

    def _cell_at(self, point: Position) -> Column:
        return self._cell_id(*(floor(degrees / self._side) for degrees in point))

    def _cell_id(self, row: Column, column: Column) -> Column:
        return shiftleft(row, 16).bitwiseOR(pmod(column, self._n_columns))

    @property
    def _n_columns(self) -> int:
        return round(360 / self._side)


def _choose_grid(shapes: DataFrame) -> tuple[float, float]:
    """Return the smallest cell size that fits the entry budget, and an upper bound on the index size in bytes.

    A bounding box spans at most two more rows and two more columns than its height and width in cells.
    """
    height = expr("north - south")
    width = expr("east - west")
    stats = shapes.agg(
        count("*"),
        F.sum(height * width),
        F.sum(height + width),
        F.max(row_bytes(shapes)),
    ).first()
    n_shapes, area, extent, shape_bytes = (value or 0 for value in stats)
    max_entries = {
        size: area / size**2 + 2 * extent / size + 4 * n_shapes
        for size in _CELL_DEGREES
    }
    budget = max(_BASE_ENTRY_BUDGET, _ENTRIES_PER_SHAPE * n_shapes)
    cell_size = min(
        (size for size in _CELL_DEGREES if max_entries[size] <= budget),
        default=max(_CELL_DEGREES),
    )
    return cell_size, max_entries[cell_size] * (shape_bytes + _ENTRY_OVERHEAD_BYTES)


class PolygonIndex:
    """Point-in-polygon index. Edges are straight lines between vertices (`corners`) in the longitude-latitude plane.

    Each polygon is split into as many latitude bands as it has vertices, so a point is tested only
    against the edges in its band rather than the whole boundary.
    """

    def __init__(self, polygons: DataFrame, id_column: str):
        with_bounds = polygons.withColumns(
            {
                "south": array_min("corners.latitude"),
                "north": array_max("corners.latitude"),
                "west": array_min("corners.longitude"),
                "east": array_max("corners.longitude"),
                "n_bands": F.size("corners"),
            }
        ).filter("south < north")
        shapes = with_bounds.drop("corners")
        edges = expr(
            "transform(corners, (corner, i) -> struct(corner AS a, corners[(i + 1) % n_bands] AS b))"
        )
        edges_by_band = (
            with_bounds.select(
                id_column, struct(shapes.columns).alias("shape"), inline(edges)
            )
            .withColumn(
                "_band",
                explode(
                    sequence(_latitude_band("a.latitude"), _latitude_band("b.latitude"))
                ),
            )
            .groupBy(id_column, "_band")
            .agg(collect_list(struct("a", "b")).alias("_edges"))
        )
        self._details = [f"shape.{name}" for name in polygons.drop("corners").columns]
        self._boxes = BoxIndex(shapes)
        self._edges = Lookup(materialize(edges_by_band), id_column, "_band")

    def enclosing(self, points: DataFrame) -> DataFrame:
        """Join each point to every polygon that contains it (even-odd rule), adding the polygon's columns."""
        candidates = (
            self._boxes.around_points(points)
            .withColumn("shape", explode("shapes"))
            .filter(
                "latitude BETWEEN shape.south AND shape.north AND longitude BETWEEN shape.west AND shape.east"
            )
            .select(
                *points.columns,
                *self._details,
                _latitude_band("latitude").alias("_band"),
            )
        )
        n_crossings = F.size(F.filter("_edges", _ray_crosses_edge))
        return (
            self._edges.join_to(candidates)
            .filter(n_crossings % 2 == 1)
            .drop("_band", "_edges")
        )


def _latitude_band(latitude_column: str) -> Column:
    return floor(
        expr(
            f"try_divide({latitude_column} - shape.south, shape.north - shape.south) * shape.n_bands"
        )
    )


def _ray_crosses_edge(edge: Column) -> Column:
    """Return whether a ray cast east from the row's position crosses the edge."""
    a = position(edge["a"])
    b = position(edge["b"])
    point = position()
    spans_latitude = (a.latitude > point.latitude) != (b.latitude > point.latitude)
    fraction = try_divide(point.latitude - a.latitude, b.latitude - a.latitude)
    return spans_latitude & (
        point.longitude < a.longitude + (b.longitude - a.longitude) * fraction
    )


def with_enclosing_circle(
    points: DataFrame, circles: DataFrame, id_column: str
) -> DataFrame:
    """Add `id_column` with the id of the enclosing circle whose centre is nearest, or null if there is none.

    Circles must have a position and `radius_nm`. Ties are broken by lowest id.
    """
    shapes = (
        circles.filter("radius_nm >= 0 AND NOT isnan(radius_nm)")
        .select(id_column, "latitude", "longitude", "radius_nm")
        .withColumns(circle_bounds(position(), col("radius_nm")))
    )
    distances = transform(
        "shapes", lambda shape: _distance_sort_key(shape, id_column, "radius_nm")
    )
    nearest = array_min(
        F.filter(distances, lambda circle: circle["distance"] <= circle["radius_nm"])
    )
    return (
        BoxIndex(shapes)
        .around_points(points)
        .withColumn(id_column, nearest[id_column])
        .drop("shapes")
    )


def with_nearest_site(
    points: DataFrame, sites: DataFrame, id_column: str, distance_column: str
) -> DataFrame:
    """Add the nearest site's id and distance, with no distance limit. Ties are broken by lowest id.

    A site can be the nearest neighbour of a point in a cell only if its distance from the cell's centre
    is within one cell diagonal of the minimum. This bound prunes sites on a coarse grid and then on a
    fine grid, so each point is compared only with the remaining candidates for its cell.
    """
    coarse_size, fine_size = 30, 6
    site_struct = struct(id_column, "latitude", "longitude").alias("_site")
    all_sites = sites.select(
        site_struct, lit(-90).alias("_south"), lit(-180).alias("_west")
    )
    candidates = _refine_candidates(
        _refine_candidates(all_sites, 180, 360, coarse_size),
        coarse_size,
        coarse_size,
        fine_size,
    )
    index = candidates.groupBy("_south", "_west").agg(
        collect_list("_site").alias("_sites")
    )

    latitude, longitude = position()
    cell_keys = {
        "_south": least(floor(latitude / fine_size) * fine_size, lit(90 - fine_size)),
        "_west": least(floor(longitude / fine_size) * fine_size, lit(180 - fine_size)),
    }
    return (
        Lookup(materialize(index), *cell_keys)
        .join_to(points.withColumns(cell_keys), "left")
        .withColumn(
            "_nearest",
            array_min(
                transform("_sites", lambda site: _distance_sort_key(site, id_column))
            ),
        )
        .withColumns(
            {
                id_column: col("_nearest")[id_column],
                distance_column: col("_nearest.distance"),
            }
        )
        .select(*points.columns, id_column, distance_column)
    )


def _refine_candidates(
    candidates: DataFrame, height: int, width: int, cell_size: int
) -> DataFrame:
    """Subdivide each cell into squares of `cell_size` degrees and prune the sites that cannot be nearest in each."""
    south, west = col("_south"), col("_west")
    min_distance = F.min("_distance").over(Window.partitionBy("_south", "_west"))
    return (
        candidates.withColumn(
            "_south",
            explode(sequence(south, south + (height - cell_size), lit(cell_size))),
        )
        .withColumn(
            "_west", explode(sequence(west, west + (width - cell_size), lit(cell_size)))
        )
        .withColumn(
            "_distance",
            distance_nm(
                Position(south + cell_size / 2, west + cell_size / 2), position("_site")
            ),
        )
        .withColumn("_behind", col("_distance") - min_distance)
        .filter(col("_behind") <= math.hypot(cell_size, cell_size) * NM_PER_DEGREE)
    )


def _distance_sort_key(shape: Column, *fields: str) -> Column:
    """Build a struct that sorts shapes by `distance` from the row's position, then by `fields`."""
    distance = distance_nm(position(), position(shape)).alias("distance")
    return struct(distance, *(shape[field].alias(field) for field in fields))
