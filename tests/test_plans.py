"""Test the physical plan properties that queries rely on to scale."""

import re

import pytest

from tests.made_up import make_bronze_df, day, make_report
from tests.settings import configured
from wakeline.cli import discover_queries
from wakeline.operators.joins import Lookup
from wakeline.plans import dimensions, gold
from wakeline.plans.fact import keyed_fact
from wakeline.plans.silver import to_silver, write_silver
from wakeline.schemas import BRONZE_SCHEMA, SILVER_SCHEMA


@pytest.fixture
def plan_of(spark, capsys):
    """Provide a function that returns a query's physical plan as text (the final plan if it has run)."""

    def explain(df) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def test_silver_partially_deduplicates_before_single_shuffle(spark, tmp_path, plan_of):
    plan = plan_of(to_silver(spark.read.schema(BRONZE_SCHEMA).parquet(str(tmp_path))))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "PushedFilters: [IsNotNull(mmsi), IsNotNull(timestamp)]" in plan


def test_gold_prunes_columns_and_builds_fact_without_shuffle(spark, tmp_path, plan_of):
    silver_df = spark.read.schema(SILVER_SCHEMA).parquet(str(tmp_path))
    assert "Exchange" not in plan_of(keyed_fact(silver_df))
    assert "ReadSchema: struct<ship_type:string>" in plan_of(
        dimensions.dim_ship_type(silver_df)
    )
    assert "ReadSchema: struct<timestamp:timestamp>" in plan_of(
        dimensions.dim_time(silver_df)
    )


@pytest.mark.parametrize(
    "name", ["track_resample", "position_spikes", "draught_changes", "passage_counts"]
)
def test_track_queries_scan_and_parse_reports_once_without_python_udfs(
    spark, awkward_data, plan_of, name
):
    df = discover_queries()[name](spark, awkward_data)
    df.toArrow()
    plan = plan_of(df)
    assert plan.count("ais_reports.parquet") == 1
    assert plan.count("gettimestamp(") == 1
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_track_legs_sorts_once_and_reuses_exchange_for_day_boundaries(
    spark, awkward_data, plan_of
):
    df = discover_queries()["track_legs"](spark, awkward_data)
    df.toArrow()
    plan = plan_of(df)
    assert (
        len(re.findall(r"Sort \[mmsi.*_slice.*timestamp", plan))
        == plan.count("ReusedExchange")
        == 1
    )


def test_silver_prunes_date_partitions_and_categories_read_dim_ship_type(
    spark, tmp_path, monkeypatch, plan_of
):
    silver_df = write_silver(
        make_bronze_df(spark, [make_report(0), make_report(86_400)]),
        str(tmp_path / "silver"),
    ).read()
    assert re.search(
        rf"PartitionFilters: \[.*= {day(1)}",
        plan_of(silver_df.where(silver_df.report_date == day(1))),
    )

    model = gold.GOLD_MODEL["dim_ship_type_category"]
    input_files = []
    spy_model = model._replace(
        build=lambda df: input_files.extend(df.inputFiles()) or model.build(df)
    )
    monkeypatch.setitem(gold.GOLD_MODEL, "dim_ship_type_category", spy_model)
    gold.write_gold(silver_df, str(tmp_path / "gold"), gold.DIMENSION_TABLES)
    assert input_files and all("/gold/dim_ship_type/" in file for file in input_files)


def test_lookup_is_broadcast_only_when_measured_size_is_small(spark, plan_of):
    def explain_lookup_join(text_length: int) -> str:
        lookup_df = spark.range(1_000).selectExpr(
            "id", f"array(struct(repeat('x', {text_length}))) AS texts"
        )
        return plan_of(Lookup(lookup_df, "id").join_to(spark.range(5)))

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in explain_lookup_join(10)
        assert "Broadcast" not in explain_lookup_join(100_000)
