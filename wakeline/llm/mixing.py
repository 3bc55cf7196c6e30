"""Resample sources to target mixture weights using only DataFrame operations.

Planning uses only each document's source, size and hash. Full documents are shuffled only when there
are too many sources to broadcast one row per source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    nanvl,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wakeline.functions.names import unique_column_name
from wakeline.llm.columns import hash_fraction, word_count
from wakeline.operators.joins import Lookup, hint_shuffle_join
from wakeline.operators.ranking import number_rows
from wakeline.storage.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a source mix.

    A budget of `scale` times the corpus size is allocated to sources by weight. Each target is capped at
    `max_epochs` times its source's size, and the excess is redistributed by weight until all caps hold.

    Fractional copies are sampled with `draws` different seeds, and each source keeps the draw closest to
    its target. This matters for sources with only a few dozen documents; `draws=1` is plain sampling.
    """

    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0
    draws: int = 16

    def __post_init__(self):
        if self.scale < 0 or not 0 < self.max_epochs <= 1e6 or self.draws < 1:
            raise ValueError(
                "scale must not be negative, draws must be positive, and max_epochs up to a million"
            )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Return each row of `documents` unchanged, repeated by the number of copies that `plan_mix` assigns it."""
    plan_col = unique_column_name(documents, "plan")
    copy_col = unique_column_name(documents, "copy")
    planned_docs = _with_mix_plan(
        documents,
        weights,
        config,
        word_count("text") if size is None else size,
        plan_col,
    )
    n_copies = _copy_count(
        col(plan_col)["rate"], _document_hash(config), col(plan_col)["draw"]
    )
    return planned_docs.withColumn(
        copy_col, explode(array_repeat(lit(True), n_copies.cast("int")))
    ).drop(plan_col, copy_col)


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Annotate each row of `documents` (`doc_id`, `text`, `source`) with its number of `copies` in the mix.

    Also adds or replaces `size` (word count by default) and the per-source `source_size` and `target`.
    A source's sampling rate is `target / source_size`. Each document gets `floor(rate)` copies, plus one
    more with probability equal to the fractional part, determined by a hash of its id and text.

    `weights` has `source` and `weight` columns; rows for the same source are summed. Null is treated as a
    regular source. Sources with no positive weight or with size 0 get a target of 0. Null sizes count as 0.
    Duplicate rows are each counted and get the same number of copies. Empty input produces an empty plan.
    """
    size = word_count("text") if size is None else size
    plan_col = unique_column_name(documents, "plan")
    plan = col(plan_col)
    output_columns = {
        "size": _counted(size),
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": _copy_count(plan["rate"], _document_hash(config), plan["draw"]),
    }
    return (
        _with_mix_plan(documents, weights, config, size, plan_col)
        .withColumns(output_columns)
        .drop(plan_col)
    )


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign `weights` round-robin to the distinct sources, ordered by code point with null last."""
    sources = number_rows(
        documents.select("source").distinct(), ["source"], "place", start=0
    )
    weight_index = (col("place") % len(weights)).cast("int")
    return sources.select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_index).alias("weight"),
    )


def _with_mix_plan(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig,
    size: Column,
    plan_col: str,
) -> DataFrame:
    sizes = materialize(
        documents.select(
            _source_key().alias("key"),
            _counted(size).alias("size"),
            _document_hash(config).alias("identity"),
        )
    )
    rates = materialize(_compute_sampling_rates(sizes, weights, config))
    join_key = unique_column_name(documents, "source_key")
    plans = rates.join(
        hint_shuffle_join(_select_best_draws(sizes, rates, config)), "key"
    ).select(
        col("key").alias(join_key),
        struct("source_size", "target", "rate", "draw").alias(plan_col),
    )
    keyed_docs = documents.withColumn(join_key, _source_key())
    keyed_sizes = sizes.withColumnRenamed("key", join_key)
    return (
        Lookup(materialize(plans), join_key)
        .join_to(keyed_docs, "left", keyed_sizes)
        .drop(join_key)
    )


def _compute_sampling_rates(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    weights = weights.groupBy(_source_key().alias("key")).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    totals = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    max_target = col("source_size") * float(config.max_epochs)
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    sources = materialize(
        totals.join(hint_shuffle_join(weights), "key", "left").withColumns(
            {"weight": weight, "ceiling": max_target}
        )
    )
    target = least("ceiling", col("weight") * _allocation_per_weight(sources, config))
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.select(
        "key", "source_size", target.alias("target"), rate.alias("rate")
    )


def _allocation_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Compute the allocation per unit weight for uncapped sources, raising it until no more sources hit their cap."""
    allocation = 0.0
    while True:
        is_capped = col("weight") * allocation >= col("ceiling")
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("ceiling"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_allocation = (
            (config.scale * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else allocation
        )
        if next_allocation <= allocation:
            return allocation
        allocation = next_allocation


def _select_best_draws(
    sizes: DataFrame, rates: DataFrame, config: MixConfig
) -> DataFrame:
    def compute_draw_error(draw: int) -> Column:
        sampled_size = F.sum(
            col("size") * _copy_count(col("rate"), col("identity"), lit(draw))
        )
        return struct(
            F.abs(sampled_size - F.max("target")).alias("miss"), lit(draw).alias("draw")
        )

    best_draw = array_min(array(*map(compute_draw_error, range(config.draws))))
    return (
        Lookup(rates, "key")
        .join_to(sizes)
        .groupBy("key")
        .agg(best_draw["draw"].alias("draw"))
    )


def _copy_count(rate: Column, doc_hash: Column, draw: Column) -> Column:
    return floor(rate) + (hash_fraction(doc_hash, draw) < rate - floor(rate)).cast(
        "long"
    )


def _document_hash(config: MixConfig) -> Column:
    return xxhash64(lit(config.seed), "doc_id", "text")


def _counted(size: Column) -> Column:
    return coalesce(size.cast("long"), lit(0))


def _source_key() -> Column:
    """Encode `source` as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))
