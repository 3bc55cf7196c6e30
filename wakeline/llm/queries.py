"""Queries that run the corpus operators with production settings on the tables in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from wakeline.llm.decontamination import OverlapThresholds, find_overlaps
from wakeline.llm.html_extraction import extract_main_text
from wakeline.llm.jaccard_join import cluster_documents
from wakeline.llm.language import fit_language_model, identify_languages
from wakeline.llm.licenses import scan_licenses
from wakeline.llm.mixing import MixConfig, plan_mix, assign_round_robin_weights
from wakeline.llm.sharding import assign_shards
from wakeline.llm.shingles import SimilarityConfig
from wakeline.llm.top_k import PivotIndex, quantize_embeddings
from wakeline.llm.toxicity import fit_toxicity_model, score_toxicity

OVERLAP_LIMITS = OverlapThresholds(length=10, coverage=1.0)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_RULES = MixConfig(scale=1.5, max_epochs=2)
N_SHARDS = 40


def read_parquet_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document shares with benchmark items, and a digest of those items' ids."""
    documents = read_parquet_table(spark, sf_dir, "documents")
    benchmark_items = read_parquet_table(spark, sf_dir, "benchmark")
    return find_overlaps(documents, benchmark_items, OVERLAP_LIMITS).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return cluster_documents(
        read_parquet_table(spark, sf_dir, "documents"),
        SimilarityConfig(shingle_words=4, percent=85),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a third of the documents from training."""
    documents = read_parquet_table(spark, sf_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    model = fit_toxicity_model(
        documents, read_parquet_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_hits"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_parquet_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, and include a checksum of each text."""
    checksum = coalesce(crc32(col("text").cast("binary")), lit(0))
    documents = read_parquet_table(spark, sf_dir, "documents").select(
        "doc_id", "text", checksum.alias("text_crc32")
    )
    return assign_shards(documents, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted source mix."""
    documents = read_parquet_table(spark, sf_dir, "documents")
    plan = plan_mix(
        documents, assign_round_robin_weights(documents, SOURCE_WEIGHTS), MIX_RULES
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the five other embeddings with the highest inner product."""
    vectors = quantize_embeddings(
        read_parquet_table(spark, sf_dir, "embeddings"), scale=256
    )
    return PivotIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's detected licence, if any, with the matching passage."""
    scanned = scan_licenses(read_parquet_table(spark, sf_dir, "documents"))
    return scanned.select(
        "doc_id",
        "license",
        "dice",
        "evidence",
        array_join("licenses", ",").alias("licenses"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_parquet_table(spark, sf_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, given `of` folds. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
