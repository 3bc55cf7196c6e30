"""Build training shards from raw documents: language ID, deduplication, decontamination, mixing and sharding.

Each stage takes the session, the previous stage's output, and the dataset directory. Each result is checkpointed
to shared storage and read back, so losing an executor only requires recomputing the current stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wakeline.llm.decontamination import REDACTION_MARKER, remove_overlaps
from wakeline.llm.jaccard_join import drop_near_duplicates
from wakeline.llm.language import fit_language_model, filter_by_language_score
from wakeline.llm.mixing import mix_sources, assign_round_robin_weights
from wakeline.llm.queries import (
    MIX_RULES,
    N_SHARDS,
    OVERLAP_LIMITS,
    SOURCE_WEIGHTS,
    read_parquet_table,
)
from wakeline.llm.sharding import assign_shards, write_shards
from wakeline.llm.shingles import SimilarityConfig
from wakeline.session import ObjectStore, build_session
from wakeline.storage.scratch import LoopState

MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the corpus labels and filter documents by `MIN_LANGUAGE_SCORE`."""
    return filter_by_language_score(docs, fit_language_model(docs), MIN_LANGUAGE_SCORE)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact spans that overlap benchmark items, and drop documents that are mostly contaminated."""
    cleaned_df = remove_overlaps(
        docs, read_parquet_table(spark, sf_dir, "benchmark"), OVERLAP_LIMITS
    )
    updated_n_chars = when(
        col("text").contains(REDACTION_MARKER), length("text")
    ).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", updated_n_chars)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_RULES
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a position within that shard."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    (_, first_stage), *remaining_stages = STAGES
    state = LoopState(
        first_stage(spark, read_parquet_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        state.advance(stage(spark, state.rows, sf_dir))
    return state.rows


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the output shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="URI",
        help="the folder of documents and benchmark",
    )
    parser.add_argument(
        "--output", required=True, metavar="URI", help="a new folder for the shards"
    )
    args = parser.parse_args(argv)
    write_shards(
        run(
            build_session("corpus pipeline", ObjectStore.from_environment()), args.data
        ),
        args.output,
    )


if __name__ == "__main__":
    main()
