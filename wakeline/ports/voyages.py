"""Voyages: trips between a vessel's consecutive calls at different ports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    when,
)

from wakeline.functions.measures import valid_or_null
from wakeline.functions.times import epoch_day, seconds_between
from wakeline.operators.joins import hint_shuffle_join
from wakeline.operators.pagerank import pagerank
from wakeline.operators.ranking import exact_quantiles
from wakeline.operators.sequences import with_neighbours
from wakeline.storage.scratch import materialize
from wakeline.tracks.fixes import FIX_COLUMNS, is_sailed, with_legs

ROUTE_KEY = ("from_port_id", "to_port_id")
VOYAGE_COLUMNS = ("mmsi", "departure", "arrival", *ROUTE_KEY)


def find_voyages(calls: DataFrame) -> DataFrame:
    """Return one row per voyage, with the columns in `VOYAGE_COLUMNS`."""
    return materialize(
        with_neighbours(calls, ["mmsi"], ["port_id"], order="arrival")
        .filter("port_id <> next.port_id")
        .selectExpr(
            "mmsi",
            "departure",
            "next.arrival",
            "port_id AS from_port_id",
            "next.port_id AS to_port_id",
        )
    )


def get_voyage_legs(fixes: DataFrame, voyages: DataFrame) -> DataFrame:
    """Return the legs between each departure and arrival, with their voyage and end-fix columns.

    Joining on vessel and day limits each fix to that day's few voyages and lets the legs be built
    without another shuffle. `previous` contains all columns of the leg's start fix.
    """
    voyage_fixes = (
        fixes.withColumn("day", epoch_day("timestamp"))
        .join(hint_shuffle_join(explode_voyage_days(fixes, voyages)), ["mmsi", "day"])
        .filter("timestamp BETWEEN departure AND arrival")
    )
    detail_columns = fixes.drop(*FIX_COLUMNS).columns
    return (
        with_legs(voyage_fixes, detail_columns, slice_by=col("day"))
        .filter("timestamp > departure")
        .drop("day")
    )


def explode_voyage_days(fixes: DataFrame, voyages: DataFrame) -> DataFrame:
    """Return one row per voyage and `day` with a fix, so implausibly long voyages do not inflate the output.

    Only voyages with a full intermediate day are joined to the vessel's active days. Each such day
    belongs to at most one voyage.
    """
    departure_day = epoch_day("departure")
    arrival_day = epoch_day("arrival")
    active_days = fixes.select("mmsi", epoch_day("timestamp").alias("day")).distinct()
    candidate_days = voyages.filter(arrival_day - departure_day > 1).join(
        hint_shuffle_join(active_days), "mmsi"
    )
    boundary_days = voyages.withColumn(
        "day", explode(array_distinct(array(departure_day, arrival_day)))
    )
    return boundary_days.unionByName(
        candidate_days.filter(col("day").between(departure_day + 1, arrival_day - 1))
    )


def compute_voyage_metrics(voyages: DataFrame, fixes: DataFrame) -> DataFrame:
    """Compute each voyage's fix count, tracked distance and duration, and maximum draught."""
    is_valid = is_sailed()
    max_leg_draught = greatest(
        valid_or_null("draught"), valid_or_null("previous.draught")
    )
    return (
        get_voyage_legs(fixes, voyages)
        .groupBy(*VOYAGE_COLUMNS)
        .agg(
            (count("*") + 1).alias("n_fixes"),
            F.sum(when(is_valid, col("leg_nm")).otherwise(0.0)).alias("sailed_nm"),
            F.sum(when(is_valid, col("leg_seconds")).otherwise(0)).alias(
                "tracked_seconds"
            ),
            F.max(max_leg_draught).alias("max_draught"),
        )
    )


def build_origin_destination_matrix(voyages: DataFrame) -> DataFrame:
    """Build the origin-destination matrix, with exact median transit times."""
    voyage_durations = voyages.withColumn(
        "seconds", seconds_between("departure", "arrival")
    )
    origin_total = F.sum("n_voyages").over(Window.partitionBy("from_port_id"))
    return (
        voyage_durations.groupBy(*ROUTE_KEY)
        .agg(count("*").alias("n_voyages"), count_distinct("mmsi").alias("n_vessels"))
        .join(
            exact_quantiles(
                voyage_durations, ROUTE_KEY, "seconds", {"median_seconds": 0.5}
            ),
            list(ROUTE_KEY),
        )
        .withColumn("share_of_origin", col("n_voyages") / origin_total)
    )


def rank_ports(voyages: DataFrame) -> DataFrame:
    """Compute each port's inbound and outbound voyage counts and its PageRank, weighted by voyage count."""
    edges = materialize(voyages.groupBy(*ROUTE_KEY).count()).toDF(
        "source", "target", "weight"
    )
    traffic = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, n_in, n_out)"
        )
        .groupBy("node")
        .agg(F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out"))
    )
    return traffic.join(pagerank(edges), "node").withColumnRenamed("node", "port_id")
