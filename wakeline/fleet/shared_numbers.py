"""Track separation for vessels that share an MMSI, such as a factory default."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    nullif,
    sequence,
    struct,
    upper,
    when,
    xxhash64,
)

from wakeline.functions.evaluation import pushdown_barrier
from wakeline.functions.geo import distance_nm, position, destination_point
from wakeline.functions.measures import has_position, valid_or_null
from wakeline.functions.text import strip_padding
from wakeline.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    seconds_between,
    time_slot,
)
from wakeline.operators.components import connected_components
from wakeline.operators.dedup import deduplicate_by_key
from wakeline.operators.joins import Lookup, hint_shuffle_join
from wakeline.operators.proximity import find_nearby_pairs
from wakeline.operators.sequences import with_neighbours
from wakeline.schemas import REPORT_KEY
from wakeline.storage.scratch import materialize
from wakeline.tracks.fixes import FIX_COLUMNS, MAX_KNOTS, knots_between

# Position jump thresholds for flagging a sender as shared. A single vessel's position errors are much rarer.
MIN_JUMPS = 6
MIN_JUMP_SHARE = 0.05
MIN_CALLSIGN_SWAPS = 3

# Maximum distance and time between two reports linked by motion, and the allowed dead-reckoning
# error: a fixed tolerance plus a fraction of the distance travelled.
MAX_LINK_NM = 6.0
MAX_LINK_SECONDS = 900
ERROR_TOLERANCE_NM = 0.25
ERROR_TOLERANCE_RATIO = 0.75

# Links at or below this cost are accepted without a wider search. Also used as the berth radius.
CLOSE_NM = 0.1
STATIONARY_KNOTS = 0.5

# Downsampling interval for trusted identities. One report per interval is enough to predict motion.
REFERENCE_SECONDS = 60


def split_shared_mmsis(silver: DataFrame) -> DataFrame:
    """Assign each report with a valid position a per-vessel `track_id` and the `evidence` for it.

    * `mmsi`: the MMSI's reports form one plausible track, so it is not shared.
    * `identity`: the MMSI is shared, but the reports with this callsign (or name, as a fallback)
      form one plausible track.
    * `motion`: the identity is missing or also shared. The report joins the track that predicts
      its position or was stationary there within a day. Otherwise it starts a new track.
    """
    reports = materialize(
        silver.filter(has_position()).select(
            *FIX_COLUMNS,
            valid_or_null("sog").alias("sog"),
            valid_or_null("cog").alias("cog"),
            _normalize_text("callsign").alias("callsign"),
            _normalize_text("name").alias("name"),
        )
    )
    flagged = _find_shared_senders(reports, ["mmsi"]).join_to(reports, "left")
    unshared = flagged.filter("is_shared IS NULL").selectExpr(
        *FIX_COLUMNS, "string(mmsi) AS track_id", "'mmsi' AS evidence"
    )
    return unshared.unionByName(
        _assign_tracks(flagged.filter("is_shared").drop("is_shared"))
    )


def _assign_tracks(reports: DataFrame) -> DataFrame:
    """Assign track IDs from the connected components of the motion graph.

    Reports with the same trusted identity share a node. Each unidentified report (`is_loose`) has its own.
    """
    reports = _with_identity(reports)
    node_id = when(col("is_loose"), xxhash64(*REPORT_KEY)).otherwise(
        xxhash64("mmsi", "identity")
    )
    nodes = materialize(
        _find_shared_senders(reports.dropna(subset="identity"), ["mmsi", "identity"])
        .join_to(reports, "left")
        .withColumn("is_loose", expr("identity IS NULL OR is_shared IS NOT NULL"))
        .withColumn("node", node_id)
        .drop("is_shared")
    )
    components = Lookup(
        materialize(connected_components(_build_motion_edges(nodes))), "node"
    )
    return components.join_to(nodes, "left").select(
        *FIX_COLUMNS,
        concat_ws("-", "mmsi", F.hex(coalesce("component", "node"))).alias("track_id"),
        when(col("is_loose"), "motion").otherwise("identity").alias("evidence"),
    )


def _normalize_text(column: str) -> Column:
    return nullif(upper(strip_padding(column)), lit(""))


def _with_identity(reports: DataFrame) -> DataFrame:
    """Add `identity`: the callsign, falling back to the only callsign seen for this MMSI and name, then the name."""
    callsign_by_name = (
        reports.dropna(subset=["name", "callsign"])
        .groupBy("mmsi", "name")
        .agg(
            expr(
                "if(min(callsign) = max(callsign), min(callsign), NULL) AS usual_callsign"
            )
        )
    )
    enriched = Lookup(materialize(callsign_by_name), "mmsi", "name").join_to(
        reports, "left"
    )
    return enriched.withColumn(
        "identity", coalesce("callsign", "usual_callsign", "name")
    ).drop("usual_callsign")


def _find_shared_senders(reports: DataFrame, sender_keys: list[str]) -> Lookup:
    """Flag senders as `is_shared` if they have too many position jumps, or jumps with callsign changes.

    An isolated spike, with no other spike adjacent in time or nearby in space, indicates a position
    error rather than a second vessel, so its two jumps are not counted.
    """
    value_columns = ["latitude", "longitude", "callsign"]
    deduplicated = deduplicate_by_key(
        reports, ["timestamp", *sender_keys], value_columns
    ).select(*sender_keys, "timestamp", *value_columns)
    is_jump = knots_between("previous", None) > MAX_KNOTS
    returns_to_track = (knots_between(None, "next") > MAX_KNOTS) & (
        knots_between("previous", "next") <= MAX_KNOTS
    )
    jump_columns = {
        "time_before": col("previous.timestamp"),
        "is_jump": is_jump,
        "is_swap": is_jump & expr("callsign <> previous.callsign"),
        "is_spike": is_jump & returns_to_track,
    }
    flagged = materialize(
        with_neighbours(deduplicated, sender_keys, value_columns)
        .withColumns(jump_columns)
        .drop("previous", "next")
    )
    nearest_spike_nm = least(
        *(
            distance_nm(position(), position(neighbour))
            for neighbour in ("previous", "next")
        )
    )
    is_consecutive = expr(
        "previous.timestamp = time_before OR next.time_before = timestamp"
    )
    has_nearby_spike = is_consecutive | (nearest_spike_nm <= MAX_LINK_NM)
    spikes = with_neighbours(
        flagged.filter("is_spike"),
        sender_keys,
        ["latitude", "longitude", "time_before"],
    )
    isolated_spikes = spikes.filter(~has_nearby_spike.eqNullSafe(True)).select(
        *sender_keys, lit(True).alias("is_stray")
    )
    shared_senders = (
        flagged.unionByName(isolated_spikes, allowMissingColumns=True)
        .groupBy(sender_keys)
        .agg(
            count("timestamp").alias("n_seconds"),
            (count_if("is_jump") - 2 * count_if("is_stray")).alias("n_jumps"),
            count_if("is_swap").alias("n_swaps"),
        )
        .filter(
            f"n_jumps >= greatest({MIN_JUMPS}, n_seconds * {MIN_JUMP_SHARE}) OR n_swaps >= {MIN_CALLSIGN_SWAPS}"
        )
        .select(*sender_keys, lit(True).alias("is_shared"))
    )
    return Lookup(materialize(shared_senders), *sender_keys)


def _build_motion_edges(reports: DataFrame) -> DataFrame:
    """Link each unidentified report to the reference report that best predicts its position.

    A reference is an earlier unidentified report or any report with a trusted identity. With at most one
    outgoing edge per node and no cycles, the graph is a forest, so two trusted identities are never merged.

    The first pass searches a narrow corridor along the report's course, which keeps dense areas cheap.
    Reports without a close match fall back to a full-radius search, then to berthed trusted vessels.
    """

    def downsample(df: DataFrame, interval_seconds: int) -> DataFrame:
        bucketed = df.withColumn("slot", time_slot("timestamp", interval_seconds))
        return deduplicate_by_key(
            bucketed, ["node", "slot"], ["timestamp", "latitude", "longitude"]
        ).drop("slot")

    def find_unmatched(edges: list[DataFrame]) -> DataFrame:
        return materialize(
            unidentified.join(
                hint_shuffle_join(
                    reduce(DataFrame.union, edges).selectExpr("a AS node")
                ),
                "node",
                "anti",
            )
        )

    unidentified = reports.filter("is_loose").withColumn(
        "own", struct("latitude", "longitude")
    )
    references = materialize(downsample(reports, REFERENCE_SECONDS))
    is_stationary = col("sog") < STATIONARY_KNOTS
    close_seconds = round(MAX_LINK_SECONDS * CLOSE_NM / ERROR_TOLERANCE_NM)
    corridor_matches = _find_best_references(
        _explode_along_course(unidentified, close_seconds),
        references,
        2 * CLOSE_NM,
        close_seconds,
        moves=True,
    )
    edges = [materialize(corridor_matches.filter(col("cost") <= CLOSE_NM))]
    edges.append(
        materialize(
            _find_best_references(
                find_unmatched(edges),
                references,
                MAX_LINK_NM,
                MAX_LINK_SECONDS,
                moves=True,
            )
        )
    )
    berthed = downsample(reports.filter(is_stationary & ~col("is_loose")), HOUR_SECONDS)
    edges.append(
        _find_best_references(
            find_unmatched(edges).filter(is_stationary),
            berthed,
            CLOSE_NM,
            DAY_SECONDS,
            moves=False,
        )
    )
    return reduce(DataFrame.union, edges).select("a", "b")


def _explode_along_course(reports: DataFrame, seconds: int) -> DataFrame:
    """Explode each report into evenly spaced positions along its course, `seconds` forward and backward."""
    step_nm = 2 * CLOSE_NM
    n_steps = coalesce(
        when(isnotnull("cog"), F.round(col("sog") * seconds / HOUR_SECONDS / step_nm)),
        lit(0),
    )
    projected_position = destination_point(
        position(), coalesce("cog", lit(0.0)), col("step") * step_nm
    )
    steps = explode(sequence(-n_steps.cast("int"), n_steps.cast("int")))
    return (
        reports.withColumn("step", steps)
        .withColumns(projected_position._asdict())
        .drop("step")
    )


def _find_best_references(
    unidentified: DataFrame,
    references: DataFrame,
    max_nm: float,
    max_seconds: int,
    moves: bool,
) -> DataFrame:
    """Match each unidentified node `a` to the reference `b` with the lowest `cost` (prediction error plus time penalty)."""
    is_candidate = expr(
        """a.mmsi = b.mmsi AND (b.timestamp < a.timestamp OR NOT b.is_loose)
        AND (a.callsign = b.callsign) IS NOT FALSE AND (a.name = b.name) IS NOT FALSE"""
    )
    elapsed_seconds = seconds_between("b.timestamp", "a.timestamp") if moves else lit(0)
    travelled_nm = coalesce("b.sog", "a.sog", lit(0.0)) * elapsed_seconds / HOUR_SECONDS
    predicted_position = destination_point(
        position("b"), coalesce("b.cog", "a.cog"), travelled_nm
    )
    range_error_nm = F.abs(
        distance_nm(position("b"), position("a.own")) - F.abs(travelled_nm)
    )
    time_penalty = F.abs(elapsed_seconds) / MAX_LINK_SECONDS * ERROR_TOLERANCE_NM
    return (
        find_nearby_pairs(
            unidentified, references, max_nm, max_seconds, is_candidate, cell_reaches=2
        )
        .withColumns(predicted_position._asdict())
        .withColumn(
            "miss",
            pushdown_barrier(
                coalesce(distance_nm(position(), position("a.own")), range_error_nm)
            ),
        )
        .filter(
            col("miss")
            <= F.abs(travelled_nm) * ERROR_TOLERANCE_RATIO + ERROR_TOLERANCE_NM
        )
        .groupBy(col("a.node").alias("a"))
        .agg(
            F.min(struct((col("miss") + time_penalty).alias("cost"), "b.node")).alias(
                "best"
            )
        )
        .selectExpr("a", "best.node AS b", "best.cost")
    )
