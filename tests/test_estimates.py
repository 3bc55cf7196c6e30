"""Approximate queries stay within their stated error of the exact answer."""

import math
import random
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit, timestamp_seconds

from tests.brute_force import douglas_peucker_size, interpolation_errors
from tests.comparison import run_sql_definition, to_pandas
from tests.made_up import make_bronze_df, make_report
from wakeline.fleet.queries import similar_routes
from wakeline.operators.similarity import find_most_similar
from wakeline.reports.queries import approx_rolling_vessels, approx_speed_quantiles
from wakeline.reports.senders import estimate_rolling_vessels, summarize_areas
from wakeline.tracks.fixes import FIX_COLUMNS, to_fixes
from wakeline.tracks.queries import track_simplify
from wakeline.tracks.simplify import simplify


def test_approx_rolling_vessels_are_close_to_exact_counts(spark, any_data):
    key_columns = ["report_date", "cell_y", "cell_x"]
    estimates = (
        to_pandas(approx_rolling_vessels(spark, any_data))
        .set_index(key_columns)
        .sort_index()
    )
    exact = (
        run_sql_definition("exact_rolling_vessels", any_data)
        .to_pandas()
        .set_index(key_columns)
        .sort_index()
    )
    assert estimates.n_rows.equals(exact.n_rows)
    assert ((estimates - exact).abs() <= (exact * 0.05).clip(lower=2)).all(axis=None)


def test_rolling_vessels_deduplicate_across_days_at_high_cardinality(spark):
    reports_df = spark.range(60_000).select(
        (col("id") % 40_000).alias("mmsi"),
        timestamp_seconds(floor(col("id") / 30_000) * 6 * 86_400).alias("timestamp"),
        lit(1.5).alias("latitude"),
        lit(1.5).alias("longitude"),
    )
    summaries_df = summarize_areas(reports_df)
    daily_rows = estimate_rolling_vessels(summaries_df).orderBy("report_date").collect()
    assert [row.vessels_7d for row in daily_rows] == pytest.approx(
        [30_000, 40_000], rel=0.03
    )
    assert summaries_df.agg(F.max(length("vessel_sketch"))).first()[0] < 17_000


def test_speed_quantiles_are_within_one_percent_rank_error(spark, any_data):
    estimates = {
        (row.cell_y, row.cell_x): row
        for row in approx_speed_quantiles(spark, any_data).collect()
    }
    cells = run_sql_definition("sorted_cell_speeds", any_data).to_pylist()
    assert len(estimates) == len(cells)
    for cell in cells:
        row, speeds = estimates[cell["cell_y"], cell["cell_x"]], cell["speeds"]
        assert row.n_reports == len(speeds)
        for quantile, estimate in (
            (0.5, row.p50_sog),
            (0.9, row.p90_sog),
            (0.99, row.p99_sog),
        ):
            min_rank = max(math.floor((quantile - 0.01) * len(speeds)), 1)
            max_rank = min(math.ceil((quantile + 0.01) * len(speeds)), len(speeds))
            assert speeds[min_rank - 1] <= estimate <= speeds[max_rank - 1]


@pytest.mark.parametrize("dataset", ["large_data", "awkward_data", "empty_data"])
def test_similar_routes_have_exact_scores_and_near_optimal_matches(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    matches = to_pandas(similar_routes(spark, data_dir))
    exact_pairs = run_sql_definition("route_similarities", data_dir).to_pandas()
    assert matches.mmsi.is_unique
    assert (matches.similarity >= 0.5).all()
    assert len(matches.merge(exact_pairs)) == len(matches)

    max_similarity = (
        exact_pairs[exact_pairs.similarity >= 0.6].groupby("mmsi").similarity.max()
    )
    similarity_gap = max_similarity - matches.set_index("mmsi").similarity.reindex(
        max_similarity.index, fill_value=0
    )
    assert (similarity_gap > 0.1).sum() <= 0.03 * len(max_similarity)


def test_many_identical_sets_do_not_mask_other_matches(spark):
    identical_rows = [(set_id, 0, list(range(20))) for set_id in range(1_000)]
    other_rows = [
        (-1, 0, list(range(10, 30))),
        (-1, 1, [100]),
        (-2, 0, list(range(11, 30))),
        (-2, 1, [100]),
        (-3, 0, [1]),
    ]
    chunks_df = spark.createDataFrame(
        identical_rows + other_rows, "set_id long, chunk long, items array<long>"
    )
    matches = {
        row.set_id: row
        for row in find_most_similar(
            chunks_df, min_size=10, min_similarity=0.5
        ).collect()
    }
    assert all(matches[set_id].similarity == 1 for set_id in range(1_000))
    assert (matches[-1].partner, matches[-1].similarity) == (-2, 20 / 21)
    assert -3 not in matches


def assert_valid_simplification(fixes: pd.DataFrame, simplified: pd.DataFrame) -> int:
    """Assert that `simplified` approximates `fixes` within tolerance, and return the Douglas-Peucker point count."""
    fixes = fixes.merge(simplified, how="left", indicator=True).sort_values(
        ["mmsi", "timestamp"]
    )
    fixes = fixes.assign(
        second=fixes.timestamp.astype("int64") // 10**6,
        is_kept=fixes["_merge"] == "both",
    )
    assert fixes.is_kept.sum() == len(simplified) == len(simplified.drop_duplicates())
    baseline_size = 0
    for _, segment in fixes.groupby(["mmsi", (fixes.second.diff() > 1_800).cumsum()]):
        track, retained_indices = segment[
            ["second", "latitude", "longitude"]
        ].to_numpy(), np.flatnonzero(segment.is_kept)
        assert (retained_indices[0], retained_indices[-1]) == (0, len(track) - 1)
        assert all(
            (interpolation_errors(track, *span) <= 0.05).all()
            for span in pairwise(retained_indices)
        )
        baseline_size += douglas_peucker_size(track, 0.05)
    return baseline_size


def test_simplified_tracks_meet_error_bound_with_near_baseline_size(spark, any_data):
    simplified = to_pandas(track_simplify(spark, any_data))
    assert len(simplified) <= 1.1 * assert_valid_simplification(
        run_sql_definition("fixes", any_data).select(FIX_COLUMNS).to_pandas(),
        simplified,
    )


def test_long_track_is_simplified_in_chunks(spark):
    rng = random.Random(3)
    reports = [
        make_report(
            step * 10,
            1,
            math.sin(step / 900),
            (step / 2_000 + 355) % 360 - 180 + rng.uniform(0, 1e-4),
        )
        for step in range(30_000)
    ]
    fixes_df = to_fixes(make_bronze_df(spark, reports))
    simplified = to_pandas(simplify(fixes_df, fixes_per_part=15_000))
    assert len(simplified) <= 1.2 * assert_valid_simplification(
        to_pandas(fixes_df), simplified
    )


@pytest.mark.parametrize(
    ("latitude", "most_kept"),
    [
        ("0D", 2),
        ("rand(1) / 1500", 2),
        ("greatest(id - 77760, 0) / 1e5", 3),
        ("greatest(0, 1 - abs(id - 100000) / 50000) / 1000", 5),
        ("if(id % 60 < 30, id % 30, 30 - id % 30) * if(id < 18000, 1e-3, 0)", 610),
    ],
    ids=[
        "moored",
        "swaying",
        "leaves at a cut",
        "drifts and returns",
        "ferries and then moors",
    ],
)
def test_chunk_boundaries_add_no_fixes_to_three_week_track(spark, latitude, most_kept):
    columns = [
        "1L AS mmsi",
        "timestamp_seconds(id * 10) AS timestamp",
        f"{latitude} AS latitude",
        "5D AS longitude",
    ]
    fixes_df = spark.range(21 * 8_640).selectExpr(*columns)
    simplified = to_pandas(simplify(fixes_df))
    assert len(simplified) <= min(
        most_kept, 1.5 * assert_valid_simplification(to_pandas(fixes_df), simplified)
    )
