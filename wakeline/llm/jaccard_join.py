"""Exact Jaccard similarity self-join using set-relation skipping (Wang, Qin, Lin, Zhang and Chang, 2017).

1. Deduplicate documents by shingle set, leaving one record per distinct *set*.
2. Prune sets that have too many unique shingles to reach the threshold with any other set.
3. Group the remaining sets into *families* of near-duplicates, stored as a leader plus deltas (`set_families`).
4. Build an inverted index on the rarest shingles of each family's members. Probe the posting lists
   block by block with positional skipping (`skip_lists`) to generate candidate family pairs.
5. Within each family and each candidate pair, derive the members' overlaps from the leaders' overlap.

Families and posting lists are split to a bounded size, so large duplicate groups and common passages do not
skew a single task. Edges between similar sets are aggregated locally into counts and spanning edges. Sets close
to the same leader form a *clique*, whose edges are counted without being enumerated, so nearly identical
documents take linear work. Near-duplicates close to the threshold must still be compared, but only by family.

Shingles are compared by their 64-bit hashes. Each row is a document regardless of `doc_id`, so repeated
rows are exact duplicates. A text that is null or has no words has an empty set and matches nothing.
Texts are never truncated, the threshold is inclusive, and empty input produces empty output.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from wakeline.functions.names import unique_column_name
from wakeline.llm.arrays import list_array, run_indices, struct_array, slice_by_weight
from wakeline.llm.columns import with_struct_fields
from wakeline.llm.set_families import (
    Family,
    build_families,
    build_index_entries,
    count_overlaps,
    compute_minhash_sketches,
)
from wakeline.llm.shingles import SimilarityConfig
from wakeline.llm.skip_lists import find_matching_entries
from wakeline.llm.text_udf import apply_text_udf
from wakeline.operators.components import connected_components
from wakeline.operators.joins import Lookup, salted_join, hint_shuffle_join
from wakeline.storage.scratch import materialize, materialized

# Approximate limits on sets and shingles per family, entries per posting list chunk, and one family's
# candidate pairs per task. These only affect partitioning, not the result.
FAMILY_SETS = 512
FAMILY_SHINGLES = 500_000
LIST_PIECE = 512
PAIRS_PER_TASK = 2_000

# Step 2 computes document frequencies for a sample of shingles (the witnesses), taken at a rate of this
# factor times (1 - threshold). A lower value prunes fewer sets but does not change the result.
WITNESS_FACTOR = 1.4

Batches = Iterator[pa.RecordBatch]

_MAX_PAIRS_PER_BATCH = 300_000
_INDEX_ENTRY_COLUMNS = ["shingle", "size", "reach", "family_id", "circle"]
_PROFILE_SCHEMA = (
    "struct<digest: binary, size: long, sketches: array<long>, witnesses: array<long>>"
)
_FAMILY_SCHEMA = (
    f"struct<{', '.join(f'{field}: array<long>' for field in Family._fields)}>"
)


def cluster_documents(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster `documents` (`doc_id`, `text`), returning one row per input row with exactly these columns:

    * `doc_id`, and `n_shingles`: the size of the document's shingle set.
    * `component_id`: the minimum id in its connected component, including its own.
    * `n_links`: the number of other documents it matches directly.
    * `class_id`: the minimum id among documents with an identical shingle set.

    Null ids sort last, so they are only chosen when there is no non-null id.
    """
    members, sets, families = _prepare_join_inputs(documents, similarity)
    clustered = Lookup(_cluster_sets(sets, families, similarity), "digest").join_to(
        members, "left"
    )
    is_singleton = isnull("n_links")
    return clustered.select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(is_singleton, col("doc_id"))
        .otherwise(col("keeper.doc_id"))
        .alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        when(is_singleton, col("doc_id"))
        .otherwise(col("first.doc_id"))
        .alias("class_id"),
    )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each similar pair of distinct sets once, as `class_a`, `class_b` (their `class_id`s) and `jaccard`."""
    _, sets, families = _prepare_join_inputs(documents, similarity)
    candidates = _find_candidate_pairs(
        families.withColumn("clique", lit(None).cast("binary")), similarity
    )
    pairs = materialize(
        candidates.mapInArrow(
            partial(_emit_similar_pairs, similarity), "a long, b long, jaccard double"
        )
    )
    class_lookup = Lookup(sets.select("set_id", "first.doc_id"), "set_id")
    for side in "ab":
        pairs = (
            class_lookup.join_to(pairs.withColumnRenamed(side, "set_id"))
            .drop("set_id")
            .withColumnRenamed("doc_id", side)
        )
    sorted_ids = array_sort(array("a", "b"))
    return pairs.select(
        sorted_ids[0].alias("class_a"), sorted_ids[1].alias("class_b"), "jaccard"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each connected component, unchanged. If several tie, keep one."""
    members, sets, families = _prepare_join_inputs(documents, similarity)
    clustered = Lookup(_cluster_sets(sets, families, similarity), "digest").join_to(
        members
    )
    key_col, keep_col, rank_col = (
        unique_column_name(documents, base_name)
        for base_name in ("row_key", "is_kept", "place")
    )
    keep_flags = materialize(
        clustered.groupBy(
            col("row_key").alias(key_col),
            (col("row_key") == col("keeper.row_key")).alias(keep_col),
        )
        .count()
        .filter(~col(keep_col) | (col("count") > 1))
        .drop("count")
    )
    row_keys = members.select(col("row_key").alias(key_col))
    flagged = Lookup(keep_flags, key_col).join_to(
        documents.withColumn(key_col, _row_key()), "left", same_keys=row_keys
    )
    deduplicated = flagged.filter(isnull(keep_col))
    if not keep_flags.filter(col(keep_col)).isEmpty():
        # Retained rows with the same id and text share a row key, so picking one requires a shuffle.
        duplicates = flagged.filter(col(keep_col))
        duplicates = duplicates.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(key_col).orderBy(_row_hash())),
        )
        deduplicated = deduplicated.union(
            duplicates.filter(col(rank_col) == 1).drop(rank_col)
        )
    return deduplicated.drop(key_col, keep_col)


def _prepare_join_inputs(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-document metadata, the distinct shingle sets, and the families of sets left after pruning."""
    texts = documents.select(
        "doc_id", _row_key().alias("row_key"), col("text").cast("string")
    )
    profiles = with_struct_fields(
        texts,
        apply_text_udf(
            partial(_profile_texts, similarity), _PROFILE_SCHEMA, col("text")
        ),
    ).drop("text")
    with materialized(
        profiles.withColumn("row_id", monotonically_increasing_id())
    ) as profiles:
        members = materialize(profiles.select("doc_id", "row_key", "digest", "size"))
        sets = materialize(
            profiles.filter("size > 0")
            .groupBy("digest", "size", "sketches")
            .agg(
                F.min("row_id").alias("set_id"),
                count("*").alias("n_copies"),
                F.min(
                    struct(isnull("doc_id").alias("is_unnamed"), "doc_id", "row_key")
                ).alias("first"),
            )
        )
        candidate_sets = materialize(_prune_isolated_sets(sets, profiles, similarity))
    bucketed_texts = Lookup(_assign_buckets(candidate_sets), "row_key").join_to(
        texts, same_keys=members
    )
    buckets = bucketed_texts.groupBy("place").agg(
        collect_set(struct("set_id", "n_copies", "text")).alias("sets")
    )
    families = buckets.mapInArrow(
        partial(_build_families, similarity),
        f"family_id long, clique binary, family {_FAMILY_SCHEMA}",
    )
    return members, sets, materialize(families)


def _prune_isolated_sets(
    sets: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop sets that have too many unique shingles to match any other set.

    A shingle is unique to a set if it first occurs in that set and its document frequency equals the set's `n_copies`.
    """
    shingle_stats = profiles.select(
        "row_id", explode("witnesses").alias("shingle")
    ).groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        F.min("row_id").alias("set_id"), count("*").alias("n_copies")
    )
    unique_counts = shingle_stats.groupBy("set_id", "n_copies").agg(
        count("*").alias("n_own")
    )
    is_candidate = 100 * coalesce("n_own", lit(0)) <= (100 - similarity.percent) * col(
        "size"
    )
    return sets.join(
        hint_shuffle_join(unique_counts), ["set_id", "n_copies"], "left"
    ).filter(is_candidate)


def _assign_buckets(candidate_sets: DataFrame) -> DataFrame:
    """Bucket each set by its most frequent MinHash sketch to co-locate near-duplicates even if some sketches differ."""
    sketches = candidate_sets.select(
        "set_id",
        "n_copies",
        "size",
        "first.row_key",
        explode("sketches").alias("sketch"),
    )
    sketch_counts = materialize(sketches.groupBy("sketch").count().filter("count > 1"))
    assignments = materialize(
        sketches.join(hint_shuffle_join(sketch_counts), "sketch", "left")
        .groupBy("row_key", "set_id", "n_copies", "size")
        .agg(F.max(struct("count", "sketch"))["sketch"].alias("sketch"))
    )
    load_factor = greatest(count("*") / FAMILY_SETS, F.sum("size") / FAMILY_SHINGLES)
    oversized_buckets = materialize(
        assignments.groupBy("sketch")
        .agg(ceil(load_factor).alias("n_parts"))
        .filter("n_parts > 1")
    )
    bucket_id = xxhash64("sketch", pmod(xxhash64("row_key"), "n_parts")).alias("place")
    return (
        Lookup(oversized_buckets, "sketch")
        .join_to(assignments, "left")
        .select("row_key", "set_id", "n_copies", bucket_id)
    )


def _find_candidate_pairs(
    families: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the family pairs (`a`, `b`) that may contain a match outside a clique, including self-pairs."""
    family_shingles = families.select(
        "family_id",
        explode(array_union("family.leader", "family.changes")).alias("shingle"),
    )
    shingle_counts = materialize(
        family_shingles.groupBy("shingle").count().filter("count > 1")
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    # Both sides are materialized, so AQE can split partitions skewed by a very common shingle.
    shared_shingles = (
        family_shingles.join(hint_shuffle_join(shingle_counts), "shingle")
        .groupBy("family_id")
        .agg(rarest_first.alias("shared"))
    )
    group_id = (
        when(isnull("clique"), xxhash64("family_id"))
        .otherwise(xxhash64("clique"))
        .alias("circle")
    )
    entries = families.select("family_id", group_id, "family").join(
        hint_shuffle_join(shared_shingles), "family_id"
    )
    entries = entries.mapInArrow(
        partial(_build_index_batches, similarity),
        ", ".join(f"{name} long" for name in _INDEX_ENTRY_COLUMNS),
    )
    pairs = materialize(
        _tile_posting_lists(materialize(entries))
        .mapInArrow(_probe_index, "id_a long, id_b long")
        .distinct()
    )
    for side in "ab":
        aliased_families = families.selectExpr(
            f"family_id AS id_{side}", f"family AS {side}"
        )
        pairs = salted_join(pairs, aliased_families, [f"id_{side}"], PAIRS_PER_TASK)
    self_pairs = families.filter(
        "clique IS NULL AND size(family.set_ids) > 1"
    ).selectExpr("family AS a", "family AS b")
    return pairs.select("a", "b").union(self_pairs)


def _tile_posting_lists(entries: DataFrame) -> DataFrame:
    """Build posting lists, split long ones into chunks, and emit one tile per chunk pair, including self-pairs.

    Entries in the same group (`circle`: the clique if any, otherwise the family) need no comparison. A long
    list's largest group therefore gets its own trailing chunks, which are paired only with the first `n_mixed`.
    """
    group_counts = entries.groupBy("shingle", "circle").count().groupBy("shingle")
    long_lists = group_counts.agg(
        F.sum("count").alias("length"),
        max_by("circle", "count").alias("largest"),
        ceil(F.max("count") / LIST_PIECE).alias("n_apart"),
        ceil((F.sum("count") - F.max("count")) / LIST_PIECE).alias("n_mixed"),
    ).filter(col("length") > LIST_PIECE)
    in_largest_group = col("circle") == col("largest")
    family_hash = xxhash64("family_id")
    n_mixed = coalesce("n_mixed", lit(1))
    n_dedicated = coalesce("n_apart", lit(0))
    n_tiles = when(in_largest_group, n_mixed).otherwise(n_mixed + n_dedicated)
    return (
        Lookup(materialize(long_lists), "shingle")
        .join_to(entries, "left")
        .withColumn(
            "piece",
            when(in_largest_group, n_mixed + pmod(family_hash, n_dedicated)).otherwise(
                pmod(family_hash, n_mixed)
            ),
        )
        .withColumn("other", explode(when(n_tiles > 0, sequence(lit(0), n_tiles - 1))))
        .groupBy(
            "shingle",
            least("piece", "other").alias("low"),
            greatest("piece", "other").alias("high"),
        )
        .agg(
            collect_list(struct("family_id", "circle", "size", "reach", "piece")).alias(
                "entries"
            )
        )
        .filter(size("entries") > 1)
        .select("entries", (col("low") == col("high")).alias("is_one_piece"))
    )


def _build_clique_edges(families: DataFrame) -> DataFrame:
    """Return spanning edges and match counts within cliques, in the same schema as `_aggregate_edges`."""
    members = families.filter("clique IS NOT NULL").selectExpr(
        "clique", "inline(arrays_zip(family.set_ids, family.n_copies)) AS (a, n_copies)"
    )
    totals = members.groupBy("clique").agg(
        F.min("a").alias("b"), F.sum("n_copies").alias("n_documents")
    )
    edges = Lookup(materialize(totals), "clique").join_to(members)
    return edges.selectExpr("a", "b", "n_documents - n_copies AS n_linked").filter(
        "n_linked > 0"
    )


def _cluster_sets(
    sets: DataFrame, families: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster the sets that have exact duplicates or matches.

    Each row has the per-document match count (`n_links`) and the representative documents of the
    set (`first`) and of its connected component (`keeper`).
    """
    aggregate_edges = partial(_aggregate_edges, similarity)
    verified_edges = _find_candidate_pairs(families, similarity).mapInArrow(
        aggregate_edges, "a long, b long, n_linked long"
    )
    edges = materialize(verified_edges.union(_build_clique_edges(families)))
    match_counts = edges.groupBy(col("a").alias("set_id")).agg(
        F.sum("n_linked").alias("n_linked")
    )
    components = connected_components(edges.select("a", "b")).toDF(
        "set_id", "component"
    )
    clustered = materialize(
        sets.join(
            hint_shuffle_join(
                match_counts.join(hint_shuffle_join(components), "set_id")
            ),
            "set_id",
            "left",
        )
        .selectExpr(
            "digest",
            "first",
            "coalesce(component, set_id) AS component",
            "n_copies - 1 + nvl(n_linked, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    representatives = materialize(
        clustered.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    return materialize(
        Lookup(representatives, "component").join_to(clustered).drop("component")
    )


def _row_key() -> Column:
    return unhex(md5(concat_ws(":", xxhash64("doc_id"), col("text").cast("string"))))


def _row_hash() -> Column:
    return xxhash64(to_json(struct("*")))


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _profile_texts(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    sets = similarity.sets_of(texts)
    sample_cutoff = (
        min(int(WITNESS_FACTOR * (100 - similarity.percent) / 100 * 2**64), 2**64 - 1)
        - 2**63
    )
    return struct_array(
        digest=pa.array([_digest(shingles) for shingles in sets]),
        size=np.array([len(shingles) for shingles in sets]),
        sketches=list_array([compute_minhash_sketches(shingles) for shingles in sets]),
        witnesses=list_array(
            [shingles[: shingles.searchsorted(sample_cutoff)] for shingles in sets]
        ),
    )


def _build_families(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in batches:
        families = []
        for bucket in batch["sets"]:
            records = bucket.values
            set_ids, first_indices = np.unique(
                records.field("set_id").to_numpy(), return_index=True
            )
            sets = similarity.sets_of(records.field("text").take(first_indices))
            families += build_families(
                set_ids,
                records.field("n_copies").to_numpy()[first_indices],
                sets,
                similarity,
            )
        fields = {
            name: list_array(values)
            for name, values in zip(Family._fields, zip(*families))
        }
        family_ids = np.array([family.set_ids[0] for family in families])
        cliques = [
            _digest(family.leader) if family.closeness(similarity).all() else None
            for family in families
        ]
        yield pa.record_batch(
            {
                "family_id": family_ids,
                "clique": pa.array(cliques, pa.binary()),
                "family": struct_array(**fields),
            }
        )


def _build_index_batches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in batches:
        families = zip(Family.each_of(batch["family"]), batch["shared"])
        entries = [
            build_index_entries(family, shared.values.to_numpy(), similarity)
            for family, shared in families
        ]
        family_keys = batch.select(["family_id", "circle"]).take(
            run_indices([len(shingles) for shingles, _, _ in entries])
        )
        yield pa.record_batch(
            [*map(np.concatenate, zip(*entries)), *family_keys.columns],
            _INDEX_ENTRY_COLUMNS,
        )


def _probe_index(batches: Batches) -> Batches:
    for batch in batches:
        lengths = batch["entries"].value_lengths().to_numpy()
        for row_slice in slice_by_weight(
            lengths.astype(np.int64) ** 2, _MAX_PAIRS_PER_BATCH
        ):
            entries, tile_ids = batch["entries"][row_slice].flatten(), run_indices(
                lengths[row_slice]
            )
            family_ids, group_ids, sizes, reaches, chunk_ids = (
                field.to_numpy() for field in entries.flatten()
            )
            a, b = find_matching_entries(tile_ids, sizes, reaches)
            is_single_chunk = batch["is_one_piece"][row_slice].to_numpy(
                zero_copy_only=False
            )
            is_candidate = (group_ids[a] != group_ids[b]) & (
                (chunk_ids[a] != chunk_ids[b]) | is_single_chunk[tile_ids[a]]
            )
            a = family_ids[a[is_candidate]]
            b = family_ids[b[is_candidate]]
            pairs = pa.table({"id_a": np.minimum(a, b), "id_b": np.maximum(a, b)})
            yield from pairs.group_by(["id_a", "id_b"], use_threads=False).aggregate(
                []
            ).to_batches()


def _compare_families(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> Iterator[tuple[Family, Family, np.ndarray, np.ndarray]]:
    """Yield each family pair with its member overlap matrix and a mask that marks each matching pair once."""
    for a, b in zip(Family.each_of(batch["a"]), Family.each_of(batch["b"])):
        overlaps = count_overlaps(a, b)
        is_match = similarity.links(overlaps, a.sizes[:, None], b.sizes)
        yield a, b, overlaps, (
            np.triu(is_match, 1) if a.set_ids[0] == b.set_ids[0] else is_match
        )


def _emit_similar_pairs(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in batches:
        for a, b, overlaps, is_match in _compare_families(similarity, batch):
            rows, columns = np.nonzero(is_match)
            jaccard = overlaps[is_match] / (
                a.sizes[rows] + b.sizes[columns] - overlaps[is_match]
            )
            yield pa.record_batch(
                {"a": a.set_ids[rows], "b": b.set_ids[columns], "jaccard": jaccard}
            )


def _aggregate_edges(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """For each matched set `a` in a family pair, emit its local component root `b` and its matching document count."""
    for batch in batches:
        edges = []
        for a, b, _, is_match in _compare_families(similarity, batch):
            roots_a, roots_b = _bipartite_components(is_match)
            for family, roots, match_counts in (
                (a, roots_a, is_match @ b.n_copies),
                (b, roots_b, a.n_copies @ is_match),
            ):
                matched = np.flatnonzero(match_counts)
                edges.append(
                    (
                        family.set_ids[matched],
                        a.set_ids[roots[matched]],
                        match_counts[matched],
                    )
                )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*edges))), ["a", "b", "n_linked"]
        )


def _bipartite_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a bipartite adjacency matrix with the minimum row index in its component."""
    n_rows = len(adjacency)
    row_labels = np.arange(n_rows)
    while True:
        column_labels = np.where(adjacency, row_labels[:, None], n_rows).min(axis=0)
        new_labels = np.minimum(
            row_labels, np.where(adjacency, column_labels, n_rows).min(axis=1)
        )
        if np.array_equal(new_labels, row_labels):
            return row_labels, column_labels
        row_labels = new_labels[new_labels]
