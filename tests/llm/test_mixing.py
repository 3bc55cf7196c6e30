"""Tests that sources are sampled in proportion to their weights, up to the epoch cap."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.made_up import (
    table,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from wakeline.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    assign_round_robin_weights,
)

WEIGHTS_SCHEMA = pa.schema({"source": pa.string(), "weight": pa.float64()})


def test_redistributes_excess_until_no_source_exceeds_epoch_cap(spark):
    counts = {"a": 100, "b": 500, "c": 1_400, None: 2_000}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * (1 + doc_id % 4), None, source)
        for doc_id, source in enumerate(sources)
    ]
    weights_df = table(spark, [("a", 6), ("b", 1), ("c", 3), (None, 1)], WEIGHTS_SCHEMA)
    config = MixConfig(1.25, max_epochs=2)
    plan = (
        plan_mix(table(spark, rows), weights_df, config)
        .toArrow()
        .to_pandas()
        .fillna({"source": "null"})
    )
    by_source = plan.assign(taken=plan["size"] * plan.copies).groupby("source")
    # Of the 12,500-word budget, `a` is capped at 500. `c` hits its cap of 7,000 only once that excess is redistributed.
    assert dict(by_source.target.max()) == pytest.approx(
        {"a": 500, "b": 2_500, "c": 7_000, "null": 2_500}
    )
    assert dict(by_source.taken.sum()) == pytest.approx(
        dict(by_source.target.max()), rel=0.01
    )
    assert dict(by_source.copies.agg(set)) == {
        "a": {2},
        "b": {2},
        "c": {2},
        "null": {0, 1},
    }

    mixed_df = mix_sources(table(spark, rows[::-1]), weights_df, config)
    assert mixed_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        dict(zip(plan.doc_id, plan.copies))
    )


def test_single_draw_samples_extra_copy_with_fractional_epoch_probability(spark):
    documents_df = table(spark, [(doc_id, "w") for doc_id in range(5_000)])
    weights_df = table(spark, [(None, 1)], WEIGHTS_SCHEMA)

    def get_ids_with_extra_copy(seed: int) -> set[int]:
        plan_df = plan_mix(documents_df, weights_df, MixConfig(3.3, seed=seed, draws=1))
        return {row.doc_id for row in plan_df.where("copies = 4").collect()}

    first_ids = get_ids_with_extra_copy(1)
    second_ids = get_ids_with_extra_copy(2)
    assert [
        len(first_ids) / 5_000,
        len(first_ids & second_ids) / 5_000,
    ] == pytest.approx([0.3, 0.09], abs=0.02)


def test_assigns_weights_to_sources_in_code_point_order_nulls_last(spark):
    documents_df = table(
        spark, [(1, "w", None, source) for source in ("é", None, "a", "B", "", "a")]
    )
    assert dict(assign_round_robin_weights(documents_df, (3, 1, 2)).collect()) == {
        "": 3,
        "B": 1,
        "a": 2,
        "é": 3,
        None: 1,
    }


def test_handles_edge_case_rows(spark, capsys):
    rows = [
        (1, None, None, "blank"),
        (2, "w", None, "unlisted"),
        (3, "w " * 600_000, None, ""),
        (4, " ", None, ""),
    ]
    rows += [(None, "a b c", None, None)] * 2
    weights_df = table(
        spark,
        [("blank", 5), ("", 1), ("", 1), (None, 2), ("absent", 9), ("unlisted", None)],
        WEIGHTS_SCHEMA,
    )
    documents_df = with_conflicting_columns(table(spark, rows)).withColumn(
        "size", lit("replaced")
    )
    plan_df = plan_mix(documents_df, weights_df, MixConfig(9, max_epochs=3))
    results = check_and_drop_conflicting_columns(plan_df)
    assert sorted(
        (row["doc_id"] or 0, row["size"], row["target"], row["copies"])
        for row in results
    ) == [
        *[(0, 3, 18, 3), (0, 3, 18, 3), (1, 0, 0, 0), (2, 1, 0, 0)],
        *[(3, 600_000, 1_800_000, 3), (4, 0, 1_800_000, 3)],
    ]
    plan_df.explain()
    assert not any(
        operator in capsys.readouterr().out
        for operator in ("Python", "Pandas", "InArrow")
    )
