"""Route distances and shipping lanes between ports, derived from observed vessel tracks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
)

from wakeline.functions.geo import (
    Position,
    distance_nm,
    interpolate,
    position,
    wrap_degrees,
)
from wakeline.functions.grid import Grid
from wakeline.operators.joins import Lookup, broadcast_if_small
from wakeline.operators.shortest_paths import shortest_distances
from wakeline.ports.voyages import ROUTE_KEY, get_voyage_legs
from wakeline.storage.scratch import materialize
from wakeline.tracks.fixes import is_sailed, with_legs

ROUTE_GRID = Grid(16)
REGION_SIDE_CELLS = 128


def compute_route_distances(
    fixes: DataFrame, ports: DataFrame, region_side: int = REGION_SIDE_CELLS
) -> DataFrame:
    """Compute shortest-path distances between connected ports over grid cells linked by valid legs."""
    cells = (ROUTE_GRID.cell_id(position("previous")), ROUTE_GRID.cell_id(position()))
    node, to_node = col("node"), col("to_node")
    edges = (
        with_legs(fixes)
        .filter((cells[0] != cells[1]) & is_sailed())
        .select(least(*cells).alias("a"), greatest(*cells).alias("b"))
        .distinct()
        .selectExpr("stack(2, a, b, b, a) AS (node, to_node)")
        .withColumns(
            {
                "region": ROUTE_GRID.tile(node, region_side),
                "to_region": ROUTE_GRID.tile(to_node, region_side),
                "length": distance_nm(
                    ROUTE_GRID.centre(node), ROUTE_GRID.centre(to_node)
                ),
            }
        )
    )
    port_nodes = ports.select("port_id", ROUTE_GRID.cell_id(position()).alias("node"))
    distances = shortest_distances(
        edges,
        port_nodes.select("node", ROUTE_GRID.tile(node, region_side).alias("region")),
    )
    port_nodes = broadcast_if_small(port_nodes)
    # Reuse one search result for both directions so that the distances are exactly symmetric.
    return (
        distances.join(port_nodes.toDF("a", "origin"), "origin")
        .join(port_nodes.toDF("b", "node"), "node")
        .filter("a < b")
        .selectExpr(
            "stack(2, a, b, b, a) AS (from_port_id, to_port_id)", "distance AS route_nm"
        )
    )


def extract_lanes(
    fixes: DataFrame, voyages: DataFrame, ports: DataFrame, n_points: int = 24
) -> DataFrame:
    """Return the lane centre line and width for each origin-destination pair, as numbered points.

    Lanes are sampled at gates: cross-sections at equal steps of progress from origin to destination.
    Each voyage contributes only its first crossing of a gate, so slow or frequently reporting vessels
    are not overweighted. The centre is the median crossing position, and `width_nm` covers 90% of the
    crossings. Every gate with at least one crossing is returned, with its sample size in `n_voyages`.
    """
    for endpoint, join_key in zip(("origin", "goal"), ROUTE_KEY):
        port_positions = ports.select(
            col("port_id").alias(join_key),
            struct("latitude", "longitude").alias(endpoint),
        )
        voyages = Lookup(port_positions, join_key).join_to(voyages)
    crossings = materialize(
        _find_gate_crossings(
            get_voyage_legs(fixes, voyages).filter(is_sailed()), n_points
        )
    )

    gate_key = [*ROUTE_KEY, "point_no"]
    longitude_offset = wrap_degrees(expr("longitude - origin.longitude"))
    median_position = struct(
        _quantile(col("latitude"), 0.5).alias("latitude"),
        wrap_degrees(
            F.min("origin.longitude") + _quantile(longitude_offset, 0.5)
        ).alias("longitude"),
    )
    centres = crossings.groupBy(gate_key).agg(
        median_position.alias("centre"), count("*").alias("n_voyages")
    )
    return (
        Lookup(materialize(centres), *gate_key)
        .join_to(crossings)
        .groupBy(*gate_key, "centre", "n_voyages")
        .agg(
            (_quantile(distance_nm(position("centre"), position()), 0.9) * 2).alias(
                "width_nm"
            )
        )
        .select(*gate_key, "centre.*", "width_nm", "n_voyages")
    )


def _quantile(value: Column, probability: float) -> Column:
    return percentile_approx(value, probability, accuracy=500)


def _find_gate_crossings(legs: DataFrame, n_points: int) -> DataFrame:
    def compute_progress(point: Position) -> Column:
        from_origin_nm = distance_nm(position("origin"), point)
        to_destination_nm = distance_nm(point, position("goal"))
        return try_divide(from_origin_nm, from_origin_nm + to_destination_nm) * (
            n_points + 1
        )

    first_gate = floor("before") + 1
    last_gate = least(floor("after"), lit(n_points))
    crossing = interpolate(
        position("previous"), position(), expr("(point_no - before) / (after - before)")
    )
    return (
        legs.withColumns(
            {
                "before": compute_progress(position("previous")),
                "after": compute_progress(position()),
            }
        )
        .withColumn(
            "point_no",
            explode(when(first_gate <= last_gate, sequence(first_gate, last_gate))),
        )
        .groupBy(*ROUTE_KEY, "origin", col("point_no").cast("int"), "mmsi", "departure")
        .agg(
            min_by(crossing.latitude, "timestamp").alias("latitude"),
            min_by(crossing.longitude, "timestamp").alias("longitude"),
        )
    )
