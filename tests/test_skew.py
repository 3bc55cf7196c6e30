"""Test that shuffle partitions stay balanced when one vessel, timestamp or report dominates the input."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.settings import configured
from wakeline.operators import joins, shortest_paths, similarity
from wakeline.plans.silver import to_silver
from wakeline.schemas import BRONZE_SCHEMA
from wakeline.tracks.fixes import to_fixes, with_legs

N_ROWS = 40_000


@pytest.fixture(autouse=True)
def unmerged_tasks(spark):
    """Disable AQE partition coalescing, which would hide the row distribution of a small shuffle."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def make_skewed_df(spark, mmsi: str, second: str) -> DataFrame:
    columns = [
        f"{mmsi} AS mmsi",
        f"timestamp_seconds({second}) AS timestamp",
        "1D AS latitude",
        "2D AS longitude",
    ]
    return spark.range(N_ROWS, numPartitions=16).selectExpr(*columns).to(BRONZE_SCHEMA)


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        n_rows for _, n_rows in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == N_ROWS
    return max(partition_sizes) / N_ROWS


def test_with_legs_spreads_hot_mmsi_across_partitions(spark):
    assert (
        largest_task_share(
            with_legs(to_fixes(make_skewed_df(spark, mmsi="8", second="id * 120")))
        )
        < 0.3
    )


def test_to_silver_spreads_hot_timestamp_across_partitions(spark):
    assert (
        largest_task_share(to_silver(make_skewed_df(spark, mmsi="id", second="0")))
        < 0.3
    )


def test_non_broadcast_lookup_spreads_identical_rows_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "LOOKUPS_PER_TASK", 100)
    vessel_lookup = joins.Lookup(spark.range(100).toDF("mmsi"), "mmsi")
    assert (
        largest_task_share(
            vessel_lookup.join_to(make_skewed_df(spark, mmsi="8", second="0"))
        )
        < 0.4
    )


def test_repartition_chunks_spreads_large_set_across_partitions(spark):
    chunks_df = spark.range(N_ROWS).selectExpr("8 AS set_id", "id AS chunk")
    assert largest_task_share(similarity._repartition_chunks(chunks_df)) < 0.3


def test_shortest_distances_spreads_origins_in_one_region_across_tasks(
    spark, monkeypatch
):
    original_cross_region = shortest_paths._cross_region

    def cross_region_with_origin_limit(labels, edges):
        if labels["origin"].nunique() > 30:
            raise ValueError("One task got too many origins")
        return original_cross_region(labels, edges)

    monkeypatch.setattr(shortest_paths, "_cross_region", cross_region_with_origin_limit)
    nodes_df = spark.range(100).selectExpr("id AS node", "0L AS region")
    ring_edges_df = nodes_df.selectExpr(
        "*", "(node + 1) % 100 AS to_node", "0L AS to_region", "1D AS length"
    )
    assert (
        shortest_paths.shortest_distances(ring_edges_df, nodes_df).count() == 100 * 100
    )
