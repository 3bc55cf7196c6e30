"""Geofence analysis of vessel tracks: zone visits, fishing effort and line crossings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    inline,
    least,
    signum,
    struct,
    when,
)

from wakeline.functions.geo import Position, position
from wakeline.functions.measures import FISHING_KNOTS, FISHING_STATUS
from wakeline.functions.ship_types import ship_category
from wakeline.functions.times import seconds_between, utc_date
from wakeline.operators.sequences import collapse_runs, with_neighbours
from wakeline.operators.spatial import BoxIndex, PolygonIndex
from wakeline.tracks.fixes import (
    FIX_COLUMNS,
    MAX_LEG_SECONDS,
    follows_without_gap,
    is_sailed,
    with_legs,
)


def find_zone_visits(fixes_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Find each continuous visit of a vessel to a zone. A fix outside the zone or a signal gap ends the visit.

    Each fix includes the previous fix's timestamp, so only fixes inside zones need further processing.
    """
    lagged_df = with_neighbours(fixes_df, ["mmsi"]).select(
        *FIX_COLUMNS, col("previous.timestamp").alias("fix_before")
    )
    in_zone_df = PolygonIndex(
        zones_df.select("zone_id", "corners"), "zone_id"
    ).enclosing(lagged_df)
    is_same_visit = expr("fix_before = previous.last_time") & follows_without_gap()
    return collapse_runs(
        in_zone_df, ["mmsi", "zone_id"], ["fix_before"], is_same_visit
    ).selectExpr("zone_id", "mmsi", "first_time", "last_time", "n_rows AS n_fixes")


def compute_fishing_effort(fixes_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Sum the seconds at fishing speed, and the portion declared as fishing, per zone, fishing vessel and day.

    Each fix contributes the time until the vessel's next fix, unless it is followed by a signal gap.
    """
    durations_df = with_neighbours(fixes_df, ["mmsi"]).withColumn(
        "seconds", seconds_between("timestamp", "next.timestamp")
    )
    fishing_df = durations_df.filter(
        (ship_category() == "Fishing")
        & col("sog").between(*FISHING_KNOTS)
        & (col("seconds") <= MAX_LEG_SECONDS)
    )
    declared_seconds = when(
        col("navigational_status") == FISHING_STATUS, col("seconds")
    ).otherwise(0)
    return (
        PolygonIndex(zones_df.select("zone_id", "corners"), "zone_id")
        .enclosing(fishing_df)
        .groupBy("zone_id", "mmsi", utc_date("timestamp").alias("report_date"))
        .agg(
            F.sum("seconds").alias("effort_seconds"),
            F.sum(declared_seconds).alias("declared_seconds"),
        )
    )


def count_line_crossings(fixes_df: DataFrame, passages_df: DataFrame) -> DataFrame:
    """Count the valid legs and distinct vessels crossing each counting line, per day and direction.

    Left and right are relative to the direction from endpoint a to b; a point on the line counts as right.
    """
    lines_df = passages_df.selectExpr(
        "passage_id",
        "struct(latitude_a AS latitude, longitude_a AS longitude) AS a",
        "struct(latitude_b AS latitude, longitude_b AS longitude) AS b",
    )
    segments_df = _to_planar_segments(with_legs(fixes_df).filter(is_sailed()))
    candidates_df = BoxIndex(_with_bounding_box(lines_df, "a", "b")).overlapping(
        _with_bounding_box(segments_df, "start", "finish")
    )

    a, b, start, finish = (
        position(name) for name in ("shape.a", "shape.b", "start", "finish")
    )
    starts_left = _cross_product(a, b, start) > 0
    changes_side = starts_left != (_cross_product(a, b, finish) > 0)
    between_endpoints = (
        signum(_cross_product(start, finish, a))
        * signum(_cross_product(start, finish, b))
        <= 0
    )
    direction = when(starts_left, "left_to_right").otherwise("right_to_left")
    return (
        candidates_df.filter(changes_side & between_endpoints)
        .groupBy(
            "shape.passage_id",
            utc_date("timestamp").alias("report_date"),
            direction.alias("direction"),
        )
        .agg(count("*").alias("n_crossings"), count_distinct("mmsi").alias("n_vessels"))
    )


def _to_planar_segments(legs_df: DataFrame) -> DataFrame:
    """Convert legs to straight segments from `start` to `finish`. An antimeridian crossing yields one per side."""

    def build_segment(
        start_offset: Column | int, finish_offset: Column | int
    ) -> Column:
        start = struct(
            "previous.latitude",
            (col("previous.longitude") + start_offset).alias("longitude"),
        )
        finish = struct(
            "latitude", (col("longitude") + finish_offset).alias("longitude")
        )
        return struct(start.alias("start"), finish.alias("finish"))

    wrap_offset = expr("rint((longitude - previous.longitude) / 360) * 360")
    segments = when(wrap_offset == 0, array(build_segment(0, 0))).otherwise(
        array(build_segment(0, -wrap_offset), build_segment(wrap_offset, 0))
    )
    return legs_df.select("mmsi", "timestamp", inline(segments))


def _with_bounding_box(
    segments_df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    latitudes, longitudes = zip(position(start_col), position(end_col))
    return segments_df.withColumns(
        {
            "south": least(*latitudes),
            "north": greatest(*latitudes),
            "west": least(*longitudes),
            "east": greatest(*longitudes),
        }
    )


def _cross_product(start: Position, end: Position, point: Position) -> Column:
    """Return the 2D cross product: positive if `point` is left of the line from `start` to `end`, zero if on it."""
    delta_lat = end.latitude - start.latitude
    delta_lon = end.longitude - start.longitude
    return delta_lon * (point.latitude - start.latitude) - delta_lat * (
        point.longitude - start.longitude
    )
