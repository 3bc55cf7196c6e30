"""Track simplification for archiving and rendering, with bounded position error at every report timestamp."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    isnull,
    lag,
    last,
    lit,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from wakeline.functions.geo import EARTH_RADIUS_NM, distance_nm, interpolate, position
from wakeline.functions.times import DAY_SECONDS, epoch_day
from wakeline.operators.joins import Lookup, hint_shuffle_join
from wakeline.storage.scratch import LoopState, materialize
from wakeline.tracks.fixes import FIX_COLUMNS, MAX_LEG_SECONDS

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIXES_PER_CHUNK = 20_000

_SIMPLIFIED_SCHEMA = "mmsi long, part long, second long, latitude double, longitude double, is_anchor boolean, in_margin boolean"


def simplify(
    fixes: DataFrame, tolerance_nm: float = 0.05, fixes_per_part: int = FIXES_PER_CHUNK
) -> DataFrame:
    """Simplify tracks so that every dropped fix can be interpolated to within `tolerance_nm`.

    Uses Douglas-Peucker with time-synchronized distance. Fixes on both sides of a signal gap are
    always retained. For parallelism, each track is split at day boundaries into chunks of about
    `fixes_per_part` fixes. A second pass removes fixes retained only because of a chunk boundary.
    """
    epoch_seconds = unix_seconds("timestamp").alias("second")
    points = materialize(
        fixes.select(
            "mmsi",
            epoch_day("timestamp").alias("day"),
            epoch_seconds,
            "latitude",
            "longitude",
        )
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("mmsi").orderBy("day"))
    chunk_assignments = (
        points.groupBy("mmsi", "day")
        .count()
        .select(
            "mmsi",
            "day",
            floor((cumulative_count - col("count")) / fixes_per_part).alias("part"),
        )
        .where("part > 0")
    )
    simplified = materialize(
        Lookup(materialize(chunk_assignments), "mmsi", "day")
        .join_to(points, "left")
        .selectExpr(
            "mmsi", "coalesce(part, 0) AS part", "second", "latitude", "longitude"
        )
        .repartition("mmsi", "part")
        .sortWithinPartitions("mmsi", "second")
        .mapInPandas(
            partial(_simplify_batches, tolerance_nm=tolerance_nm), _SIMPLIFIED_SCHEMA
        )
    )
    reconciled = _reconcile_chunk_boundaries(
        simplified.where("in_margin"), points, tolerance_nm
    ).select(simplified.columns)
    return (
        simplified.where("NOT in_margin")
        .union(reconciled)
        .withColumn("timestamp", timestamp_seconds("second"))
        .select(*FIX_COLUMNS)
    )


def _reconcile_chunk_boundaries(
    margin_fixes: DataFrame, points: DataFrame, tolerance_nm: float
) -> DataFrame:
    """Filter the retained fixes near chunk boundaries to those required by the full track.

    An *anchor* is a fix that is always retained. A chunk's *margins* extend from each endpoint to the
    nearest anchor. Each span between two anchors that crosses a chunk boundary is checked against all
    its original fixes. If it is within tolerance, its interior fixes are dropped. Otherwise, the retained
    fix closest in time to the maximum-error fix becomes an anchor, and both halves are checked again.
    """
    track_window = Window.partitionBy("mmsi").orderBy("second")

    def leg_crosses_chunks(offset: int) -> Column:
        neighbour = lag(struct("part", "second"), offset).over(track_window)
        return (neighbour["part"] != col("part")) & (
            F.abs(neighbour["second"] - col("second")) <= MAX_LEG_SECONDS
        )

    def is_chunk_endpoint(offset: int) -> Column:
        return ~lag("part", offset).over(track_window).eqNullSafe(col("part"))

    flagged_fixes = margin_fixes.withColumn(
        "is_cut", coalesce(leg_crosses_chunks(1) | leg_crosses_chunks(-1), lit(False))
    )
    is_segment_endpoint = (is_chunk_endpoint(1) | is_chunk_endpoint(-1)) & ~col(
        "is_cut"
    )
    state = LoopState(
        flagged_fixes.withColumn("is_anchor", col("is_anchor") | is_segment_endpoint)
    )
    while not state.rows.where("is_cut AND NOT is_anchor").isEmpty():
        state.advance(_split_or_prune_spans(state.rows, points, tolerance_nm))
    return state.rows


def _split_or_prune_spans(
    margin_fixes: DataFrame, points: DataFrame, tolerance_nm: float
) -> DataFrame:
    anchor = when(col("is_anchor"), struct("second", "latitude", "longitude"))
    vessel_window = Window.partitionBy("mmsi")
    endpoints = {
        name: last(anchor, ignorenulls=True).over(vessel_window.orderBy(sort_order))
        for name, sort_order in {"start": asc("second"), "end": desc("second")}.items()
    }
    interior_fixes = (
        margin_fixes.withColumns(endpoints)
        .where("NOT is_anchor")
        .withColumn("span", col("start.second"))
    )
    days = sequence(
        *(floor(col(f"{endpoint}.second") / DAY_SECONDS) for endpoint in endpoints)
    )
    span_days = (
        interior_fixes.where("is_cut")
        .select("mmsi", "span", *endpoints)
        .distinct()
        .withColumn("day", explode(days))
    )
    expected_pos = interpolate(
        position("start"),
        position("end"),
        expr("(second - span) / (end.second - span)"),
    )
    max_errors = (
        points.join(hint_shuffle_join(span_days), ["mmsi", "day"])
        .where("second > span AND second < end.second")
        .groupBy("mmsi", "span")
        .agg(
            F.max(
                struct(distance_nm(position(), expected_pos).alias("error"), "second")
            ).alias("worst")
        )
    )
    proximity_window = Window.partitionBy("mmsi", "span").orderBy(
        expr("abs(second - worst.second)"), "second"
    )
    return (
        interior_fixes.join(hint_shuffle_join(max_errors), ["mmsi", "span"], "left")
        .where(isnull("worst") | (col("worst.error") > tolerance_nm))
        .withColumn(
            "is_anchor", isnull("worst") | (row_number().over(proximity_window) == 1)
        )
        .select(margin_fixes.columns)
        .union(margin_fixes.where("is_anchor"))
    )


def _simplify_batches(
    batches: Iterator[pd.DataFrame], tolerance_nm: float
) -> Iterator[pd.DataFrame]:
    """Simplify batches of sorted fixes, buffering the trailing chunk until it is complete."""
    pending_chunk = None
    for batch in batches:
        fixes = pd.concat([pending_chunk, batch], ignore_index=True)
        last_chunk_start = np.flatnonzero(_chunk_start_mask(fixes))[-1]
        complete_chunks = fixes.iloc[:last_chunk_start]
        pending_chunk = fixes.iloc[last_chunk_start:]
        if last_chunk_start:
            yield _simplify_chunks(complete_chunks, tolerance_nm)
    if pending_chunk is not None:
        yield _simplify_chunks(pending_chunk, tolerance_nm)


def _chunk_start_mask(fixes: pd.DataFrame) -> np.ndarray:
    return np.concatenate(
        [[True], (np.diff(fixes["mmsi"]) != 0) | (np.diff(fixes["part"]) != 0)]
    )


def _simplify_chunks(fixes: pd.DataFrame, tolerance_nm: float) -> pd.DataFrame:
    """Return the fixes retained by a vectorized, breadth-first Douglas-Peucker pass over all chunks."""
    points = fixes[["second", "latitude", "longitude"]].to_numpy(dtype=float).T
    is_chunk_start = _chunk_start_mask(fixes)
    follows_gap = (np.diff(points[0], prepend=0) > MAX_LEG_SECONDS) & ~is_chunk_start
    is_anchor = follows_gap | np.roll(follows_gap, -1)
    keep_mask = is_anchor | is_chunk_start | np.roll(is_chunk_start, -1)

    # If the middle of three fixes deviates by more than twice the tolerance, no line fits all three.
    # A fix is required there regardless of chunk boundaries, so mark the middle one as an anchor.
    interior_idx = np.flatnonzero(~keep_mask)
    keep_mask[interior_idx] = is_anchor[interior_idx] = (
        _interpolation_error_nm(
            points, interior_idx, interior_idx - 1, interior_idx + 1
        )
        > 2 * tolerance_nm
    )

    candidate_idx = np.flatnonzero(~keep_mask)
    while len(candidate_idx):
        retained_idx = np.flatnonzero(keep_mask)
        span_ids = retained_idx.searchsorted(candidate_idx)
        errors = _interpolation_error_nm(
            points, candidate_idx, retained_idx[span_ids - 1], retained_idx[span_ids]
        )
        exceeds_tolerance = errors > tolerance_nm
        max_error_idx = (
            pd.Series(errors)[exceeds_tolerance]
            .groupby(span_ids[exceeds_tolerance])
            .idxmax()
            .to_numpy(dtype=int)
        )
        (
            keep_mask[candidate_idx[max_error_idx]],
            is_anchor[candidate_idx[max_error_idx]],
        ) = (True, errors[max_error_idx] > 2 * tolerance_nm)
        candidate_idx = candidate_idx[
            np.isin(span_ids, span_ids[max_error_idx]) & ~keep_mask[candidate_idx]
        ]

    anchors_by_chunk = pd.Series(is_anchor).groupby(is_chunk_start.cumsum())
    in_margin = (anchors_by_chunk.cumsum() == is_anchor) | (
        anchors_by_chunk.cumsum() == anchors_by_chunk.transform("sum")
    )
    return fixes.assign(is_anchor=is_anchor, in_margin=in_margin.to_numpy())[keep_mask]


def _interpolation_error_nm(
    points: np.ndarray,
    target_idx: np.ndarray,
    start_idx: np.ndarray,
    end_idx: np.ndarray,
) -> np.ndarray:
    """Return each target fix's haversine distance from its time-interpolated position between `start_idx` and `end_idx`."""
    (time, latitude, longitude), start = points[:, target_idx], points[:, start_idx]
    delta_seconds, delta_latitude, delta_longitude = points[:, end_idx] - start
    fraction = (time - start[0]) / delta_seconds
    expected_latitude = start[1] + delta_latitude * fraction
    expected_longitude = (
        start[2] + (delta_longitude - 360 * np.rint(delta_longitude / 360)) * fraction
    )
    cos_latitude_product = np.cos(np.radians(latitude)) * np.cos(
        np.radians(expected_latitude)
    )
    haversine = (
        np.sin(np.radians(latitude - expected_latitude) / 2) ** 2
        + cos_latitude_product
        * np.sin(np.radians(longitude - expected_longitude) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_NM * np.arcsin(np.sqrt(haversine.clip(0, 1)))
