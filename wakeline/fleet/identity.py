"""Vessel identity tracking across attribute and MMSI changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, when

from wakeline.functions.keys import is_well_formed_imo
from wakeline.functions.times import epoch_day
from wakeline.operators.components import connected_components
from wakeline.operators.dedup import deduplicate_by_key
from wakeline.operators.joins import Lookup
from wakeline.operators.sequences import with_neighbours, with_running_total
from wakeline.schemas import VESSEL_ATTRIBUTE_COLUMNS
from wakeline.storage.scratch import materialize


def build_vessel_history(silver: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD) of vessel attributes.

    Reports without a name carry no attributes and are ignored. `valid_to` is exclusive, and null for
    the current version. Reverting to earlier attribute values starts a new version.
    """
    named_reports = silver.filter("name IS NOT NULL").select(
        "mmsi", "timestamp", *VESSEL_ATTRIBUTE_COLUMNS
    )
    deduplicated = deduplicate_by_key(
        named_reports, ["timestamp", "mmsi"], VESSEL_ATTRIBUTE_COLUMNS
    )
    with_details = deduplicated.withColumn("details", struct(*VESSEL_ATTRIBUTE_COLUMNS))
    changes = materialize(
        with_neighbours(with_details, ["mmsi"], ["details"])
        .filter("details IS DISTINCT FROM previous.details")
        .select("mmsi", "timestamp", "details.*")
    )
    versions = with_running_total(
        changes, ["mmsi"], "timestamp", epoch_day("timestamp"), lit(1), "version_no"
    )
    return with_neighbours(versions, ["mmsi"]).selectExpr(
        "mmsi",
        "version_no",
        *VESSEL_ATTRIBUTE_COLUMNS,
        "timestamp AS valid_from",
        "next.timestamp AS valid_to"
    )


def find_identity_groups(silver: DataFrame) -> DataFrame:
    """Assign each MMSI to a group of MMSIs transitively linked by shared, well-formed IMO numbers."""
    imo = col("imo")
    mmsi_imo_pairs = silver.select("mmsi", "imo").distinct()
    cleaned_pairs = materialize(
        mmsi_imo_pairs.withColumn("imo", when(is_well_formed_imo(imo), imo))
    )
    # Link each MMSI to the smallest MMSI with the same IMO number to avoid generating all pairwise edges.
    valid_pairs = cleaned_pairs.dropna()
    min_mmsi_by_imo = Lookup(
        valid_pairs.groupBy("imo").agg(F.min("mmsi").alias("b")), "imo"
    )
    components = connected_components(
        min_mmsi_by_imo.join_to(valid_pairs).selectExpr("mmsi AS a", "b")
    )
    members = materialize(
        Lookup(components.toDF("mmsi", "component"), "mmsi")
        .join_to(cleaned_pairs, "left")
        .selectExpr("mmsi", "imo", "coalesce(component, mmsi) AS group_id")
    )
    groups = members.groupBy("group_id").agg(
        count_distinct("mmsi").alias("n_mmsi"), count_distinct("imo").alias("n_imo")
    )
    vessels = members.select("mmsi", "group_id").distinct()
    return Lookup(groups, "group_id").join_to(vessels).select("mmsi", *groups.columns)
