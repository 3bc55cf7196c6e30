"""Tests that shards are balanced by bytes, tokens and rows, and have contiguous slot numbers."""

import random

import numpy as np
import pandas as pd

from tests.llm.made_up import (
    table,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from wakeline.llm import sharding
from wakeline.llm.sharding import assign_shards, pack, write_shards
from wakeline.storage.scratch import materialize


def make_varied_size_rows(n_rows: int) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows with varied word lengths, so byte counts do not simply track word counts."""
    rng = random.Random(1)
    return [
        (i, str(i) + f" {'x' * rng.choice([1, 30])}" * int(rng.lognormvariate(2, 1)))
        for i in range(n_rows)
    ]


def collect_shard_assignments(documents_df, n_shards: int) -> pd.DataFrame:
    assignments = (
        assign_shards(documents_df, n_shards)
        .toArrow()
        .to_pandas()
        .sort_values(["shard", "slot"], ignore_index=True)
    )
    assert list(assignments.slot) == list(assignments.groupby("shard").cumcount())
    return assignments


def relative_range(totals: pd.Series) -> float:
    return (totals.max() - totals.min()) / totals.mean()


def test_pack_picks_bin_with_most_capacity_in_dominant_dimension():
    assert list(pack(np.array([[6, 1], [1, 5], [0, 4], [3, 0]]), 2, np.ones(2))) == [
        0,
        1,
        0,
        1,
    ]


def test_balances_bytes_tokens_and_rows_and_colocates_duplicates(spark):
    rows = make_varied_size_rows(6_000)
    rows += [(-doc_id, text) for doc_id, text in rows[1:500]]
    assignments = collect_shard_assignments(table(spark, rows), 8)
    by_shard = assignments.assign(words=assignments.text.str.count(" ") + 1).groupby(
        "shard"
    )
    assert sorted(zip(assignments.doc_id, assignments.text)) == sorted(rows)
    assert assignments.groupby("text").shard.nunique().max() == 1
    assert relative_range(by_shard["size"].sum()) < 0.02
    assert (
        max(relative_range(by_shard.words.sum()), relative_range(by_shard.size()))
        < 0.08
    )
    assert assignments.equals(
        collect_shard_assignments(table(spark, rows[::-1]).repartition(5), 8)
    )


def test_smaller_cell_size_does_not_change_shard_assignments(spark, monkeypatch):
    documents_df = table(
        spark, make_varied_size_rows(2_000) + [(-i, "a copy") for i in range(1, 300)]
    )
    baseline = collect_shard_assignments(documents_df, 2)
    monkeypatch.setattr(sharding, "BYTES_PER_CELL", 500)
    with_small_cells = collect_shard_assignments(documents_df, 2)
    assert dict(zip(with_small_cells.doc_id, with_small_cells.shard)) == dict(
        zip(baseline.doc_id, baseline.shard)
    )


def test_splits_oversized_group_across_shards_even_if_rows_are_identical(spark):
    duplicates = [(doc_id, "a copy " * 30) for doc_id in range(-900, 0)] + [
        (None, "the same row " * 16)
    ] * 900
    assignments = collect_shard_assignments(
        table(spark, make_varied_size_rows(1_000) + duplicates), 10
    )
    assert len(assignments) == 2_800
    assert relative_range(assignments.groupby("shard")["size"].sum()) < 0.03


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (None, "é" * 2_000_000),
        (5, "ab"),
        (5, "ab"),
    ]
    results = check_and_drop_conflicting_columns(
        assign_shards(with_conflicting_columns(table(spark, rows)), 6)
    )
    assert sorted((row["shard"], row["slot"], row["size"]) for row in results) == [
        *[(0, 0, 4_000_016), (1, 0, 18), (1, 1, 18)],
        *[(2, 0, 16), (2, 1, 16), (3, 0, 16)],
    ]


def test_written_shards_round_trip_all_rows_in_slot_order(spark, tmp_path):
    rows = make_varied_size_rows(200)
    write_shards(assign_shards(table(spark, rows), 3), str(tmp_path / "shards"))
    parts = [pd.read_parquet(path) for path in tmp_path.glob("shards/shard=*/part-*")]
    assert len(parts) == 3
    assert all(list(part.slot) == list(range(len(part))) for part in parts)
    assert sorted(row for part in parts for row in zip(part.doc_id, part.text)) == rows


def test_large_shard_is_written_by_multiple_tasks_in_slot_order(spark, tmp_path):
    sharded_df = materialize(
        assign_shards(table(spark, make_varied_size_rows(1_000)), 2)
    )
    write_shards(sharded_df, str(tmp_path / "shards"), file_bytes=20_000)
    for shard, n_rows in sharded_df.groupBy("shard").count().collect():
        parts = [
            pd.read_parquet(path)
            for path in sorted(tmp_path.glob(f"shards/shard={shard}/part-*"))
        ]
        assert max(part["size"].sum() for part in parts) < 40_000
        assert list(pd.concat(parts).slot) == list(range(n_rows))
