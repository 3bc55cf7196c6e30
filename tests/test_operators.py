"""Test the generic operators against brute-force reference implementations."""

import random
from itertools import accumulate, groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    floor,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
)

from tests.brute_force import dijkstra, edit_distance, great_circle_nm, solve_pagerank
from tests.comparison import assert_same_rows, run_sql_definition
from tests.made_up import make_df, make_port
from tests.settings import configured
from wakeline.operators import joins, pagerank, spatial
from wakeline.operators.components import connected_components
from wakeline.operators.fuzzy import join_by_edit_distance
from wakeline.operators.proximity import find_nearby_pairs
from wakeline.operators.ranking import exact_quantiles, number_rows
from wakeline.operators.sequences import (
    asof_join,
    collapse_runs,
    with_neighbours,
    with_running_total,
)
from wakeline.operators.shortest_paths import shortest_distances
from wakeline.schemas import PORTS_SCHEMA
from wakeline.tracks.queries import zone_visits

# Events map (key, second) to a label. Timestamps cluster around day boundaries, some several days apart.
seconds_near_midnight = st.builds(
    lambda day, second: day * 86_400 + second,
    st.sampled_from([0, 1, 2, 9]),
    st.integers(-4, 4),
)
labels = st.sampled_from([None, 1, 1])
labelled_events = st.dictionaries(
    st.tuples(st.integers(1, 2), seconds_near_midnight), labels, min_size=12
)
fast_settings = settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)


def make_events_df(spark, events: dict):
    rows = [
        {"key": key, "second": second, "label": label}
        for (key, second), label in events.items()
    ]
    table = pa.Table.from_pylist(rows, pa.schema(dict.fromkeys(rows[0], pa.int64())))
    return spark.createDataFrame(table).withColumn(
        "timestamp", timestamp_seconds("second")
    )


def seconds_by_key(events: dict) -> dict[int, list[int]]:
    return {
        key: [second for _, second in group]
        for key, group in groupby(sorted(events), lambda pair: pair[0])
    }


@fast_settings
@given(moments=labelled_events)
def test_with_neighbours_matches_unsliced_window(spark, moments):
    result_df = with_neighbours(make_events_df(spark, moments), ["key"], ["second"])
    expected = [
        (key, *triple)
        for key, seconds in seconds_by_key(moments).items()
        for triple in zip(seconds, [None, *seconds], [*seconds[1:], None])
    ]
    assert (
        sorted(
            result_df.select(
                "key", "second", "previous.second", "next.second"
            ).collect()
        )
        == expected
    )


@fast_settings
@given(moments=labelled_events)
def test_collapse_runs_merges_across_day_boundaries(spark, moments):
    runs_df = collapse_runs(
        make_events_df(spark, moments),
        ["key"],
        ["label"],
        expr("label <=> previous.label"),
    )
    expected = []
    for key, seconds in seconds_by_key(moments).items():
        for label, group in groupby(
            [(moments[key, second], second) for second in seconds], lambda pair: pair[0]
        ):
            run = [second for _, second in group]
            expected.append(
                (
                    key,
                    run[0],
                    run[-1],
                    len(run),
                    label,
                    run[0] == seconds[0],
                    run[-1] == seconds[-1],
                )
            )
    time_columns = [unix_seconds(name) for name in ("first_time", "last_time")]
    assert (
        sorted(
            runs_df.select(
                "key", *time_columns, "n_rows", "label", "is_first", "is_last"
            ).collect()
        )
        == expected
    )


@fast_settings
@given(moments=labelled_events)
def test_running_totals_carry_over_between_slices(spark, moments):
    second = col("second")
    totals_df = with_running_total(
        make_events_df(spark, moments),
        ["key"],
        "second",
        floor(second / 3),
        second,
        "total",
    )
    expected = [
        (key, *pair)
        for key, seconds in seconds_by_key(moments).items()
        for pair in zip(seconds, accumulate(seconds))
    ]
    assert sorted(totals_df.select("key", "second", "total").collect()) == expected


@pytest.mark.parametrize("offsets", [(0, -2), (2, 5), (-3, -86_400)])
@fast_settings
@given(moments=labelled_events)
def test_asof_join_matches_first_row_in_offset_range(spark, offsets, moments):
    events_df = make_events_df(spark, moments)
    expected = []
    for key, second in sorted(moments):
        candidates = [
            other
            for other in seconds_by_key(moments)[key]
            if min(offsets) <= other - second <= max(offsets)
        ]
        if candidates:
            expected.append(
                (key, second, candidates[0 if offsets[0] < offsets[1] else -1])
            )
    joined_df = asof_join(events_df, events_df, ["key"], "timestamp", offsets, "found")
    assert (
        sorted(joined_df.select("key", "second", "found.second").collect()) == expected
    )


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so small inputs still span multiple range partitions."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_row_numbers_are_consecutive_with_nulls_last(spark, many_ranges):
    df = spark.range(5_000).selectExpr("if(id < 10, NULL, id % 3 div 2) AS hot", "id")
    numbered_df = number_rows(df, ["hot", "id"], "place", start=7).orderBy(
        asc_nulls_last("hot"), "id"
    )
    assert [row.place for row in numbered_df.collect()] == list(range(7, 5_007))


def test_quantiles_are_exact_when_group_spans_partitions(spark, many_ranges):
    rng = random.Random(1)
    groups = {
        None: [rng.random() for _ in range(3_000)],
        1: [2.0] * 50 + [3.0] * 50,
        2: [7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.95, "greatest": 1.0}
    actual = exact_quantiles(
        spark.createDataFrame(rows, "key int, value double"),
        ["key"],
        "value",
        probabilities,
    ).collect()
    expected = {
        key: pytest.approx(np.quantile(values, list(probabilities.values())))
        for key, values in groups.items()
    }
    assert {key: quantiles for key, *quantiles in actual} == expected


def test_salted_join_spreads_hot_key_across_partitions(spark, many_ranges):
    left_df = spark.range(3_000).selectExpr("if(id < 1000, 0, id) AS key", "id AS a")
    right_df = spark.range(20).selectExpr("if(id < 10, 0, id + 1000) AS key", "id AS b")
    joined_df = joins.salted_join(left_df, right_df.hint("merge"), ["key"], crowd=100)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert (
        joined_df.withColumn("task", spark_partition_id())
        .filter("key = 0")
        .select("task")
        .distinct()
        .count()
        > 1
    )


@pytest.mark.parametrize("crowd", [1_000, 3])
def test_find_nearby_pairs_handles_poles_and_antimeridian(spark, crowd):
    rng = random.Random(2)
    clusters = [
        (0.0, 0.0, 0.01),
        (70.0, 180.0, 0.03),
        (89.99, 0.0, 180.0),
        (-89.99, 0.0, 180.0),
    ]
    coordinates = [
        (y + rng.uniform(-0.01, 0.01), x + rng.uniform(-spread, spread))
        for y, x, spread in clusters * 70
    ]
    points = [
        (point_id, rng.randrange(-99, 99), y, (x + 180) % 360 - 180)
        for point_id, (y, x) in enumerate(coordinates)
    ]
    points += [
        (-1, 0, 90.0, 0.0),
        (-2, 60, 90.0, 77.0),
        (-3, 0, 70.0, 180.0),
        (-4, -60, 70.0, -180.0),
    ]
    points_df = spark.createDataFrame(
        points, "id int, second int, latitude double, longitude double"
    )
    points_df = points_df.withColumn("timestamp", timestamp_seconds("second"))
    pairs_df = find_nearby_pairs(
        points_df, points_df, 0.2, 60, expr("a.id < b.id"), crowd=crowd
    )
    expected = [
        (a[0], b[0])
        for a, b in product(sorted(points), repeat=2)
        if a[0] < b[0]
        and abs(a[1] - b[1]) <= 60
        and great_circle_nm(*a[2:], *b[2:]) <= 0.2
    ]
    assert sorted(pairs_df.select("a.id", "b.id").collect()) == expected


def test_nearest_site_matches_brute_force_worldwide(spark):
    rng = random.Random(3)
    sites = np.array([(rng.uniform(-90, 40), rng.uniform(100, 180)) for _ in range(60)])
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(2_000)] + [
        (90.0, 180.0)
    ]
    points_df = spark.createDataFrame(points, "latitude double, longitude double")
    ports_df = make_df(
        spark,
        [make_port(port_id, *site) for port_id, site in enumerate(sites)],
        PORTS_SCHEMA,
    )
    actual = spatial.with_nearest_site(
        points_df, ports_df, "port_id", "miles"
    ).collect()
    expected = {point: great_circle_nm(*point, *sites.T).argmin() for point in points}
    assert {(row.latitude, row.longitude): row.port_id for row in actual} == expected


def test_spatial_join_without_broadcast_matches_reference_sql(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(joins, "LOOKUPS_PER_TASK", 100)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    assert_same_rows(
        zone_visits(spark, awkward_data),
        run_sql_definition("zone_visits", awkward_data),
    )


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_connected_components_handles_long_chains_and_large_hubs(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    monkeypatch.setattr(joins, "LOOKUPS_PER_TASK", 500)
    chain_edges = list(pairwise(range(300)))
    hub_edges = [(5_000, spoke) for spoke in range(1_000, 3_000)]
    edges_df = spark.createDataFrame(
        chain_edges + hub_edges + [(-1, -2), (-2, -1), (9_000, 9_000), (None, 4)],
        "a long, b long",
    )
    expected = (
        dict.fromkeys(range(300), 0)
        | dict.fromkeys([*range(1_000, 3_000), 5_000], 1_000)
        | {-1: -2, -2: -2}
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        assert sorted(connected_components(edges_df).collect()) == sorted(
            expected.items()
        )


def test_shortest_paths_can_leave_and_reenter_region(spark):
    rng = random.Random(4)
    edges = [
        (node, node + rng.randrange(1, 12), rng.uniform(0.1, 9))
        for node in list(range(70)) * 2
    ]
    directed_edges = [
        (a, a // 20, b, b // 20, length)
        for *endpoints, length in edges
        for a, b in (endpoints, endpoints[::-1])
    ]
    origins = [0, 45, 500]
    distances_df = shortest_distances(
        spark.createDataFrame(
            directed_edges,
            "node long, region long, to_node long, to_region long, length double",
        ),
        spark.createDataFrame(
            [(node, node // 20) for node in origins], "node long, region long"
        ),
    )
    expected = {
        (origin, node): length
        for origin in origins
        for node, length in dijkstra(edges, origin).items()
    }
    assert {
        (origin, node): length for origin, node, length in distances_df.collect()
    } == pytest.approx(expected)


def test_pagerank_handles_cycles_and_dangling_nodes(spark):
    edges = [(1, 2, 3), (2, 1, 1), (2, 3, 5), (4, 1, 2), (5, 6, 1), (6, 5, 1)]
    edges_df = spark.createDataFrame(edges, "source long, target long, weight long")
    assert dict(pagerank.pagerank(edges_df).collect()) == pytest.approx(
        solve_pagerank(edges), rel=1e-12
    )


def test_edit_distance_join_finds_all_pairs_within_threshold(spark):
    rng = random.Random(5)
    words = sorted(
        {"".join(rng.choices("aø\U0001f6a2", k=rng.randrange(10))) for _ in range(200)}
    )
    words_df = spark.createDataFrame([(word,) for word in words], "text string")
    expected = [
        (a, b, distance)
        for a, b in product(words, repeat=2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    assert (
        sorted(
            join_by_edit_distance(
                words_df, "text", words_df.toDF("term"), "term", 2
            ).collect()
        )
        == expected
    )
