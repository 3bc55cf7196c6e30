"""Tests that each pipeline stage affects only the test records injected for it."""

import random

import pytest

import corpus_pipeline
from tests.comparison import to_pandas
from tests.llm.made_up import DOCUMENTS_SCHEMA, generate_words, write_corpus
from wakeline.llm.decontamination import REDACTION_MARKER
from wakeline.llm.queries import N_SHARDS, read_parquet_table
from wakeline.storage.scratch import materialize


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    texts, benchmark_text = [
        " ".join(generate_words(rng, 100)) for _ in range(200)
    ], " ".join(generate_words(rng, 20))
    texts += [
        "12345",
        None,
        texts[0],
        f"{texts[1]} tamine",
        f"{texts[2][:300]}\n{benchmark_text}",
        benchmark_text,
    ]
    rows = [
        (doc_id, text, "aa", f"s{doc_id % 4}", text and len(text))
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])

    documents_df = read_parquet_table(spark, data_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, data_dir))
        results.append(to_pandas(documents_df).sort_values("doc_id"))
    identified, deduplicated, decontaminated, mixed, sharded = results

    assert all(
        list(result.columns) == DOCUMENTS_SCHEMA.names for result in results[:-1]
    )
    assert list(identified.doc_id) == [*range(200), 202, 203, 204, 205]
    assert list(deduplicated.doc_id) == [*range(200), 204, 205]
    assert list(decontaminated.text) == [
        *texts[:200],
        f"{texts[2][:300]}\n{REDACTION_MARKER}",
    ]
    assert list(decontaminated.n_chars) == list(decontaminated.text.str.len())
    assert dict(mixed.source.value_counts()) == pytest.approx(
        {"s0": 100, "s1": 33, "s2": 67, "s3": 100}, abs=3
    )
    assert list(sharded.text) == list(mixed.text)
    assert set(sharded.shard) == set(range(N_SHARDS))


def test_decontamination_recomputes_n_chars_only_for_redacted_texts(spark, tmp_path):
    rows = [
        (1, "kalo mine suta", "aa", "s", None),
        (2, "kalo mine ripo", "aa", "s", 99),
        (3, None, "aa", "s", 0),
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, "ripo")])
    decontaminated_df = corpus_pipeline.decontaminate(
        spark, read_parquet_table(spark, data_dir, "documents"), data_dir
    )
    assert dict(decontaminated_df.select("doc_id", "n_chars").collect()) == {
        1: None,
        2: len(f"kalo mine {REDACTION_MARKER}"),
        3: 0,
    }


def test_cli_writes_shards_from_edge_case_corpus(spark, odd_corpus, tmp_path):
    corpus_pipeline.main(["--data", odd_corpus, "--output", str(tmp_path / "shards")])
    assert {
        (row.doc_id, row.slot)
        for row in spark.read.parquet(str(tmp_path / "shards")).collect()
    } == {(1, 0)}


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
