"""Vessel movement metrics: distance, resampled tracks, stops, status durations and cargo operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    floor,
    greatest,
    least,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from wakeline.functions.geo import interpolate, position
from wakeline.functions.measures import is_stationary, is_valid
from wakeline.functions.times import DAY_SECONDS, seconds_between, time_slot, utc_date
from wakeline.operators.sequences import collapse_runs, with_neighbours
from wakeline.tracks.fixes import (
    FIX_COLUMNS,
    MAX_LEG_SECONDS,
    follows_without_gap,
    is_sailed,
    is_signal_gap,
    with_legs,
)

MIN_STOP_SECONDS = 1_800
MIN_DRAUGHT_CHANGE_METRES = 0.45


def compute_daily_distance(fixes: DataFrame) -> DataFrame:
    """Aggregate distance sailed and time tracked per vessel and day. Each leg counts towards its UTC end date."""
    is_valid_movement = is_sailed()
    return (
        with_legs(fixes)
        .groupBy("mmsi", utc_date("timestamp").alias("report_date"))
        .agg(
            count("*").alias("n_fixes"),
            count_if(is_signal_gap()).alias("n_gaps"),
            count_if(~is_signal_gap() & ~is_valid_movement).alias("n_jumps"),
            F.sum(when(is_valid_movement, col("leg_nm")).otherwise(0.0)).alias(
                "distance_nm"
            ),
            F.sum(when(is_valid_movement, col("leg_seconds")).otherwise(0)).alias(
                "tracked_seconds"
            ),
        )
    )


def resample(fixes: DataFrame, interval_seconds: int = 600) -> DataFrame:
    """Resample all tracks to a shared fixed-interval time grid, interpolating between fixes only on valid legs."""
    first_tick = when(
        is_sailed(), time_slot("previous.timestamp", interval_seconds) + 1
    ).otherwise(ceil(unix_seconds("timestamp") / interval_seconds))
    last_tick = time_slot("timestamp", interval_seconds)
    ticks = when(col("first_tick") <= last_tick, sequence("first_tick", last_tick))

    is_interpolated = expr("tick <> timestamp")
    fraction = seconds_between("previous.timestamp", "tick") / col("leg_seconds")
    interpolated_pos = interpolate(position("previous"), position(), fraction)
    reported_pos = position()
    return (
        with_legs(fixes)
        .withColumn("first_tick", first_tick)
        .withColumn("tick_no", explode(ticks))
        .withColumn("tick", timestamp_seconds(col("tick_no") * interval_seconds))
        .select(
            "mmsi",
            "tick",
            when(is_interpolated, interpolated_pos.latitude)
            .otherwise(reported_pos.latitude)
            .alias("latitude"),
            when(is_interpolated, interpolated_pos.longitude)
            .otherwise(reported_pos.longitude)
            .alias("longitude"),
            is_interpolated.alias("interpolated"),
        )
    )


def detect_stops(fixes: DataFrame) -> DataFrame:
    """Return the location and time range of each vessel stop. Fixes without a valid speed are ignored."""
    valid_speed_fixes = fixes.filter(is_valid("sog")).withColumn(
        "is_still", is_stationary()
    )
    continues_run = expr("is_still = previous.is_still") & follows_without_gap()
    return (
        collapse_runs(
            valid_speed_fixes,
            ["mmsi"],
            ["is_still", "latitude", "longitude"],
            continues_run,
        )
        .filter(
            col("is_still")
            & (seconds_between("first_time", "last_time") >= MIN_STOP_SECONDS)
        )
        .withColumnsRenamed(
            {"first_time": "start_time", "last_time": "end_time", "n_rows": "n_fixes"}
        )
        .select("mmsi", "start_time", "end_time", "n_fixes", "latitude", "longitude")
    )


def compute_time_in_status(fixes: DataFrame) -> DataFrame:
    """Sum seconds per vessel, day and status. A status applies until the next fix; signal gaps are excluded."""
    start = unix_seconds("timestamp")
    end = unix_seconds("next.timestamp")
    day_start = col("day") * DAY_SECONDS
    return (
        with_neighbours(fixes, ["mmsi"])
        .filter(end - start <= MAX_LEG_SECONDS)
        .withColumn(
            "day",
            explode(
                sequence(floor(start / DAY_SECONDS), floor((end - 1) / DAY_SECONDS))
            ),
        )
        .groupBy(
            "mmsi",
            date_from_unix_date("day").alias("report_date"),
            "navigational_status",
        )
        .agg(
            F.sum(
                least(end, day_start + DAY_SECONDS) - greatest(start, day_start)
            ).alias("status_seconds")
        )
    )


def detect_cargo_operations(fixes: DataFrame) -> DataFrame:
    """Return fixes where the draught change exceeds the threshold, labelled `loaded` or `unloaded`."""
    draught_change = expr("draught - previous.draught")
    return (
        with_neighbours(fixes.filter(is_valid("draught")), ["mmsi"], ["draught"])
        .filter(F.abs(draught_change) > MIN_DRAUGHT_CHANGE_METRES)
        .select(
            *FIX_COLUMNS,
            "draught",
            col("previous.timestamp").alias("previous_time"),
            col("previous.draught").alias("previous_draught"),
            when(draught_change > 0, "loaded")
            .otherwise("unloaded")
            .alias("change_kind"),
        )
    )
