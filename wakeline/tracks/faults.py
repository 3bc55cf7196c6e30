"""Track anomaly detection: signal gaps while under way and isolated position outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wakeline.functions.geo import distance_nm, position
from wakeline.functions.grid import Grid
from wakeline.functions.measures import is_under_way
from wakeline.functions.times import seconds_between, time_slot
from wakeline.operators.joins import hint_shuffle_join
from wakeline.operators.sequences import with_neighbours
from wakeline.storage.scratch import materialize
from wakeline.tracks.fixes import (
    FIX_COLUMNS,
    MAX_KNOTS,
    MAX_LEG_SECONDS,
    knots_between,
    with_legs,
)


def find_signal_gaps_under_way(fixes_df: DataFrame) -> DataFrame:
    """Find signal gaps of moving vessels, flagging whether others reported in the same 1-degree cell meanwhile.

    A vessel has no fixes during its own gap, so any fix in that interval is from another vessel. A gap
    always extends past the time slot in which it starts, so for each cell and slot only the last fix
    in the slot and the first fix after it are needed.
    """
    binned_df = materialize(fixes_df).withColumns(
        {
            "cell": Grid(1).cell_id(position()),
            "slot": time_slot("timestamp", MAX_LEG_SECONDS),
        }
    )
    slot_bounds_df = binned_df.groupBy("cell", "slot").agg(
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")
    )
    cell_activity_df = with_neighbours(
        slot_bounds_df, ["cell"], order="first_time"
    ).selectExpr(
        "cell",
        "slot",
        "last_time AS last_in_slot",
        "next.first_time AS first_after_slot",
    )
    return (
        with_neighbours(binned_df, ["mmsi"], ["latitude", "longitude"])
        .filter(
            is_under_way()
            & (seconds_between("timestamp", "next.timestamp") > MAX_LEG_SECONDS)
        )
        .join(hint_shuffle_join(cell_activity_df), ["cell", "slot"], "left")
        .select(
            "mmsi",
            col("timestamp").alias("gap_start"),
            col("next.timestamp").alias("gap_end"),
            "latitude",
            "longitude",
            distance_nm(position(), position("next")).alias("distance_nm"),
            expr(
                "(last_in_slot > timestamp OR first_after_slot < next.timestamp) IS TRUE AS others_heard"
            ),
        )
    )


def find_position_spikes(fixes_df: DataFrame) -> DataFrame:
    """Find fixes with implausible inbound and outbound speeds but a plausible speed between their neighbours."""
    speed_cols = {
        "knots_in": col("leg_knots"),
        "knots_out": knots_between(None, "next"),
        "knots_direct": knots_between("previous", "next"),
    }
    return (
        with_legs(fixes_df)
        .withColumns(speed_cols)
        .filter(
            f"knots_in > {MAX_KNOTS} AND knots_out > {MAX_KNOTS} AND knots_direct <= {MAX_KNOTS}"
        )
        .select(*FIX_COLUMNS, *speed_cols)
    )
