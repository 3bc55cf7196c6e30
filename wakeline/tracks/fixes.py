"""Fixes and legs, the inputs to all track analysis.

A *fix* is a vessel's deduplicated position at a given second. A *leg* connects two consecutive fixes of a vessel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wakeline.functions.evaluation import pushdown_barrier
from wakeline.functions.geo import distance_nm, position
from wakeline.functions.measures import has_position
from wakeline.functions.times import HOUR_SECONDS, seconds_between
from wakeline.operators.dedup import deduplicate_by_key
from wakeline.operators.sequences import with_neighbours
from wakeline.plans.silver import (
    clean_reports,
    get_tiebreak_columns,
    filter_identified_reports,
)

FIX_COLUMNS = ("mmsi", "timestamp", "latitude", "longitude")

# Longer legs are signal gaps and faster legs are position jumps. In both cases the actual route is unknown.
MAX_LEG_SECONDS = 1_800
MAX_KNOTS = 60.0


def to_fixes(reports_df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Keep one valid position per vessel and second, choosing the lowest latitude, then longitude.

    `extra_cols` come from that position's silver row. `reports_df` may be silver or bronze: position
    selection and deduplication happen in one step, which saves a shuffle.
    """
    order_by = [
        "latitude",
        "longitude",
        *(
            name
            for name in get_tiebreak_columns(extra_cols)
            if name in reports_df.columns
        ),
    ]
    deduplicated_df = deduplicate_by_key(
        filter_identified_reports(reports_df).filter(has_position()),
        ["timestamp", "mmsi"],
        order_by,
    )
    return clean_reports(deduplicated_df).select(*FIX_COLUMNS, *extra_cols)


def with_legs(
    fixes_df: DataFrame, carry: Sequence[str] = (), slice_by: Column | None = None
) -> DataFrame:
    """Add `leg_seconds`, `leg_nm` and `leg_knots` for the leg ending at each fix (null for a vessel's first fix).

    The structs `previous` and `next` hold the adjacent fixes' timestamp, position and `carry` columns.
    """
    return (
        with_neighbours(
            fixes_df, ["mmsi"], ["latitude", "longitude", *carry], slice_by=slice_by
        )
        .withColumn("leg_seconds", seconds_between("previous.timestamp", "timestamp"))
        .withColumn(
            "leg_nm", pushdown_barrier(distance_nm(position("previous"), position()))
        )
        .withColumn("leg_knots", col("leg_nm") * HOUR_SECONDS / col("leg_seconds"))
    )


def knots_between(start_fix: str | None, end_fix: str | None) -> Column:
    """Return the speed in knots between two fixes, each a struct column name or `None` for the current row."""
    timestamp_cols = (
        f"{fix}.timestamp" if fix else "timestamp" for fix in (start_fix, end_fix)
    )
    return (
        distance_nm(position(start_fix), position(end_fix))
        * HOUR_SECONDS
        / seconds_between(*timestamp_cols)
    )


def is_signal_gap() -> Column:
    """Return whether the leg's duration exceeds `MAX_LEG_SECONDS`."""
    return col("leg_seconds") > MAX_LEG_SECONDS


def is_sailed() -> Column:
    """Return whether the leg is neither a signal gap nor a position jump."""
    return ~is_signal_gap() & (col("leg_knots") <= MAX_KNOTS)


def follows_without_gap() -> Column:
    """Return a `collapse_runs` predicate: whether a run starts within `MAX_LEG_SECONDS` of the previous run's end."""
    return seconds_between("previous.last_time", "first_time") <= MAX_LEG_SECONDS
