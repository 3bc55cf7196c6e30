"""Data quality audits for the silver and gold layers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from wakeline.functions.grid import Grid
from wakeline.functions.keys import is_well_formed_imo
from wakeline.functions.measures import MEASURES, has_position, is_valid
from wakeline.functions.times import hour_start
from wakeline.operators.joins import hint_shuffle_join
from wakeline.plans.silver import filter_identified_reports, with_report_date
from wakeline.schemas import REPORT_KEY

# With fewer recaptures than this, a capture-recapture estimate is badly biased (Robson and Regier, 1964).
MIN_OVERLAP = 7

# Standard normal quantile for a 95% confidence interval.
_Z_SCORE = 1.96


def audit_value_ranges(silver: DataFrame) -> DataFrame:
    """Count null, unavailable, valid and invalid values per day and measurement field."""
    field_counts = [
        struct(
            lit(field).alias("field"),
            count_if(isnull(field)).alias("n_null"),
            count_if(col(field) == measure.unavailable).alias("n_unavailable"),
            count_if(is_valid(field)).alias("n_valid"),
        )
        for field, measure in MEASURES.items()
    ]
    counts_by_vessel = (
        with_report_date(silver)
        .groupBy("report_date", "mmsi")
        .agg(count("*").alias("n_rows"), array(*field_counts).alias("tallies"))
        .select("report_date", "n_rows", inline("tallies"))
        .withColumn("n_invalid", expr("n_rows - n_null - n_unavailable - n_valid"))
    )
    return counts_by_vessel.groupBy("report_date", "field").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_null", "n_unavailable", "n_valid", "n_invalid")
        ),
        count_if(col("n_invalid") > 0).alias("n_vessels_invalid"),
    )


def audit_hull_numbers(silver: DataFrame, register: DataFrame) -> DataFrame:
    """Return IMO numbers that are malformed, missing from the register or reported by multiple MMSIs."""
    imo_stats = (
        silver.filter("imo IS NOT NULL")
        .groupBy("imo")
        .agg(
            count_distinct("mmsi").alias("n_mmsi"),
            count("*").alias("n_reports"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    registered_imos = register.select("imo", lit(True).alias("registered")).distinct()
    return (
        imo_stats.join(hint_shuffle_join(registered_imos), "imo", "left")
        .fillna({"registered": False})
        .withColumn("well_formed", is_well_formed_imo(col("imo")))
        .filter("NOT well_formed OR NOT registered OR n_mmsi > 1")
        .select(
            "imo",
            "well_formed",
            "registered",
            "n_mmsi",
            "n_reports",
            "first_seen",
            "last_seen",
        )
    )


def audit_coverage(
    main_reports: DataFrame, second_reports: DataFrame, cells_per_degree: int = 4
) -> DataFrame:
    """Count the vessel-hours observed by each network per grid cell and estimate the true total.

    Uses Chapman's capture-recapture estimator, treating the networks as independent samples of the same
    traffic: less overlap implies more missed traffic. The estimate and `main_coverage` are null where
    both networks share fewer than `MIN_OVERLAP` vessel-hours. `coverage_low` and `coverage_high` give
    the 95% Wilson score interval for the main network's coverage, which is 0 to 1 if there is no sample.
    """
    chapman_estimate = expr("(n_main + 1) / (n_both + 1) * (n_second + 1) - 1")
    observations = (
        main_reports.select(*REPORT_KEY, lit(True).alias("by_main"))
        .unionByName(second_reports.select(*REPORT_KEY, lit(False).alias("by_main")))
        .filter(has_position())
        .withColumns(Grid(cells_per_degree).cell_columns())
    )
    return (
        filter_identified_reports(observations)
        .groupBy("cell_y", "cell_x", "mmsi", hour_start("timestamp"))
        .agg(
            expr("bool_or(by_main) AS by_main"),
            expr("bool_or(NOT by_main) AS by_second"),
        )
        .groupBy("cell_y", "cell_x")
        .agg(
            count_if("by_main").alias("n_main"),
            count_if("by_second").alias("n_second"),
            count_if(expr("by_main AND by_second")).alias("n_both"),
        )
        .withColumn(
            "est_vessel_hours", when(col("n_both") >= MIN_OVERLAP, chapman_estimate)
        )
        .withColumn("main_coverage", expr("n_main / est_vessel_hours"))
        .withColumns(
            {"coverage_low": _coverage_bound(-1), "coverage_high": _coverage_bound(1)}
        )
    )


def _coverage_bound(sign: int) -> Column:
    n_both = col("n_both")
    n_second = col("n_second")
    variance = n_both * (1 - n_both / greatest(n_second, lit(1)))
    bound = (
        n_both + _Z_SCORE**2 / 2 + sign * _Z_SCORE * sqrt(variance + _Z_SCORE**2 / 4)
    ) / (n_second + _Z_SCORE**2)
    return least(greatest(bound, lit(0.0)), lit(1.0))


def audit_foreign_keys(
    relationships: dict[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Count null keys, orphan rows and duplicate parent keys for each join key and its (child, parent) pair.

    `n_matches` is the row count the join would produce. It is computed from per-key counts to avoid
    running a join that could fan out.
    """
    audits = (
        _audit_foreign_key(join_key, child, parent)
        for join_key, (child, parent) in relationships.items()
    )
    return reduce(DataFrame.unionByName, audits)


def _audit_foreign_key(join_key: str, child: DataFrame, parent: DataFrame) -> DataFrame:
    def sum_or_zero(expression: str) -> Column:
        return coalesce(F.sum(expr(expression)), lit(0))

    key = col(join_key).alias("key")
    return (
        child.select(key, lit(True).alias("in_child"))
        .unionByName(
            parent.select(key, lit(False).alias("in_child")).filter("key IS NOT NULL")
        )
        .groupBy("key")
        .agg(
            expr("count_if(in_child) AS n_child"),
            expr("count_if(NOT in_child) AS n_parent"),
        )
        .agg(
            lit(join_key).alias("link"),
            sum_or_zero("n_child").alias("n_child_rows"),
            sum_or_zero("if(key IS NULL, n_child, 0)").alias("n_null_keys"),
            sum_or_zero("if(key IS NOT NULL AND n_parent = 0, n_child, 0)").alias(
                "n_orphans"
            ),
            sum_or_zero("if(n_parent > 1, 1, 0)").alias("n_repeated_keys"),
            sum_or_zero("n_child * n_parent").alias("n_matches"),
        )
    )
