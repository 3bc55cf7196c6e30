"""Matching of crew-entered, free-text destinations to ports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnotnull,
    lit,
    lower,
    replace,
    struct,
    substring_index,
    when,
)

from wakeline.functions.text import strip_padding
from wakeline.operators.fuzzy import join_by_edit_distance
from wakeline.operators.joins import Lookup
from wakeline.storage.scratch import materialize


def match_destinations(
    silver: DataFrame, ports: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each distinct destination to a port by code, falling back to a fuzzy match on name.

    `match_kind` is `code`, `name` or `none`. Only the last segment of `FROM>TO` is used. Matching
    ignores case and padding, and ties go to the lowest port ID.
    """
    destinations = materialize(
        silver.filter("destination IS NOT NULL")
        .groupBy("destination")
        .agg(count("*").alias("n_reports"))
        .withColumn(
            "text", lower(strip_padding(substring_index("destination", ">", -1)))
        )
    )
    port_codes = (
        ports.filter("port_code <> ''")
        .groupBy(lower("port_code").alias("code"))
        .agg(
            struct(lit(0).alias("edits"), F.min("port_id").alias("port_id")).alias(
                "by_code"
            )
        )
    )
    destination_texts = destinations.filter("text <> ''").select("text")
    port_names = ports.select("port_id", lower("port_name").alias("name"))
    name_matches = (
        join_by_edit_distance(destination_texts, "text", port_names, "name", max_edits)
        .groupBy("text")
        .agg(F.min(struct("edits", "port_id")).alias("by_name"))
    )
    match_kind = (
        when(isnotnull("by_code"), "code")
        .when(isnotnull("by_name"), "name")
        .otherwise("none")
    )
    with_code_matches = Lookup(port_codes, "code").join_to(
        destinations.withColumn("code", replace("text", lit(" "))), "left"
    )
    return (
        Lookup(materialize(name_matches), "text")
        .join_to(with_code_matches, "left")
        .withColumns(
            {"match_kind": match_kind, "match": coalesce("by_code", "by_name")}
        )
        .select(
            "destination", "n_reports", "match_kind", "match.port_id", "match.edits"
        )
    )
