"""Test port PageRank, sea route distances and shipping lane extraction."""

import math
from itertools import permutations

import pytest

from tests.brute_force import dijkstra, great_circle_nm, solve_pagerank
from tests.comparison import run_sql_definition, to_pandas
from tests.made_up import make_bronze_df, make_df, make_port, make_report
from wakeline.dataset import Dataset
from wakeline.ports import queries
from wakeline.ports.calls import find_port_calls
from wakeline.ports.routes import extract_lanes
from wakeline.ports.voyages import find_voyages, explode_voyage_days
from wakeline.schemas import PORTS_SCHEMA
from wakeline.tracks.fixes import to_fixes


def test_port_rank_matches_reference_pagerank(spark, any_data):
    routes = [
        tuple(row.values())[:3]
        for row in run_sql_definition("port_flows", any_data).to_pylist()
    ]
    ranks = queries.port_rank(spark, any_data).collect()
    assert {row.port_id: row.score for row in ranks} == pytest.approx(
        solve_pagerank(routes), rel=1e-10
    )
    for row in ranks:
        assert row.n_in == sum(
            n_voyages for _, to_port, n_voyages in routes if to_port == row.port_id
        )
        assert row.n_out == sum(
            n_voyages for from_port, _, n_voyages in routes if from_port == row.port_id
        )


def test_route_distances_match_dijkstra(spark, any_data):
    def get_cell_centre(latitude, longitude):
        return tuple(
            (math.floor(degrees * 16) + 0.5) / 16 for degrees in (latitude, longitude)
        )

    legs = (
        run_sql_definition("legs", any_data).to_pandas().query("is_sailed").itertuples()
    )
    cell_pairs = {
        (
            get_cell_centre(leg.from_latitude, leg.from_longitude),
            get_cell_centre(leg.latitude, leg.longitude),
        )
        for leg in legs
    }
    edges = [(a, b, great_circle_nm(*a, *b)) for a, b in cell_pairs]
    port_cells = {
        row.port_id: get_cell_centre(row.latitude, row.longitude)
        for row in Dataset(spark, any_data).ports().collect()
    }
    distances = {port_id: dijkstra(edges, cell) for port_id, cell in port_cells.items()}
    expected = {
        (a, b): distances[a][port_cells[b]]
        for a, b in permutations(port_cells, 2)
        if port_cells[b] in distances[a]
    }

    rows = queries.sea_route_distances(spark, any_data).collect()
    actual = {(a, b): length for a, b, length in rows}
    assert len(rows) == len(expected)
    assert actual == pytest.approx(expected, rel=1e-9, abs=1e-8)
    assert all(actual[a, b] == actual[b, a] for a, b in actual)


def test_lane_follows_curve_across_antimeridian_and_ignores_outlier(spark):
    def make_voyage_reports(mmsi: int, offset_nm: float) -> list[dict]:
        fractions = [0.0] * 5 + [step / 40 for step in range(1, 40)] + [1.0] * 5
        return [
            make_report(
                300 * step,
                mmsi,
                0.2 * math.sin(math.pi * fraction) + offset_nm / 60,
                (fraction + 359.5) % 360 - 180,
            )
            for step, fraction in enumerate(fractions)
        ]

    reports = [
        row
        for mmsi in range(40)
        for row in make_voyage_reports(mmsi, offset_nm=mmsi / 40 - 0.5)
    ]
    reports += [
        row | {"latitude": -row["latitude"]} for row in make_voyage_reports(99, 0.0)
    ]
    fixes_df = to_fixes(make_bronze_df(spark, reports))
    ports_df = make_df(
        spark, [make_port(1, 0.0, 179.5), make_port(2, 0.0, -179.5)], PORTS_SCHEMA
    )
    lane = to_pandas(
        extract_lanes(
            fixes_df, find_voyages(find_port_calls(fixes_df, ports_df)), ports_df
        )
    ).sort_values("point_no")
    fractions = (lane.longitude - 179.5) % 360
    assert list(lane.point_no) == list(range(1, 25))
    assert fractions.is_monotonic_increasing
    assert list(lane.latitude) == pytest.approx(
        [0.2 * math.sin(math.pi * fraction) for fraction in fractions], abs=0.003
    )
    # 90% of voyages span 0.9 nm north to south. The perpendicular width is smaller where the lane slopes.
    slopes = [0.2 * math.pi * math.cos(math.pi * fraction) for fraction in fractions]
    assert list(lane.width_nm) == pytest.approx(
        [0.9 / math.hypot(1, slope) for slope in slopes], abs=0.06
    )
    assert set(lane.n_voyages) == {41}

    single_voyage_df = fixes_df.where("mmsi = 0")
    lane = to_pandas(
        extract_lanes(
            single_voyage_df,
            find_voyages(find_port_calls(single_voyage_df, ports_df)),
            ports_df,
        )
    )
    assert list(lane.n_voyages) == [1] * 24


def test_lanes_have_valid_geometry_and_voyage_counts(spark, any_data):
    points = to_pandas(queries.shipping_lane_extraction(spark, any_data))
    routes = run_sql_definition("port_flows", any_data).to_pandas()
    points = points.merge(
        routes, "left", on=["from_port_id", "to_port_id"], suffixes=("", "_on_route")
    )
    assert points.empty == routes.empty
    assert points.eval(
        "abs(latitude) <= 90 and abs(longitude) <= 180 and width_nm >= 0"
    ).all()
    assert points.n_voyages.between(1, points.n_voyages_on_route).all()


def test_voyage_with_outlier_timestamps_explodes_only_to_days_with_fixes(spark):
    calls = [(-7_168 * 86_400, 0.0), (0, 1.0)]
    reports = [
        make_report(start + 300 * step, 1, 0.0, longitude)
        for start, longitude in calls
        for step in range(5)
    ]
    fixes_df = to_fixes(
        make_bronze_df(spark, [*reports, make_report(-3 * 86_400, 1, 0.0, 0.5)])
    )
    voyages_df = find_voyages(
        find_port_calls(
            fixes_df,
            make_df(
                spark, [make_port(1, 0.0, 0.0), make_port(2, 0.0, 1.0)], PORTS_SCHEMA
            ),
        )
    )
    assert explode_voyage_days(fixes_df, voyages_df).count() == 3
