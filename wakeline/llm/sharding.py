"""Assign documents to shards that are jointly balanced by bytes, tokens and rows.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). Documents with identical
text form a group. Packing is sequential, so Spark first reduces the corpus to a number of items that depends
only on the shard count: each heavy group is one item, and the remaining groups are hashed into buckets.
For row numbering, each item is split into sub-partitions of bounded size (cells), one task per cell.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    isnull,
    lit,
    octet_length,
    pmod,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)

from wakeline.functions.names import unique_column_name
from wakeline.llm.arrays import run_indices, positions_in_runs
from wakeline.llm.columns import hash_fraction, word_count
from wakeline.operators.joins import Lookup
from wakeline.storage.scratch import materialize

ROW_OVERHEAD_BYTES = 16
BUNDLES_PER_SHARD = 64
BYTES_PER_CELL = 128 * 1024 * 1024

# Dimensions to balance and their dot-product weights. Bytes are weighted highest because they determine file sizes.
DIMENSION_WEIGHTS = {"bytes": 1.0, "tokens": 0.5, "rows": 0.05}

_PIECE_COLUMNS = ["first_rank", "rows", "shard", "first_slot"]


def assign_shards(
    documents: DataFrame, n_shards: int, tokens: Column | None = None
) -> DataFrame:
    """Assign each row of `documents` (`doc_id`, `text`) a `shard` and a `slot` within it, both contiguous from 0.

    Also adds or replaces `size`: the text's UTF-8 byte length plus `ROW_OVERHEAD_BYTES`. `tokens` defaults
    to the word count. A group stays in one shard unless it exceeds the target shard size in bytes, in which
    case it is split, even if its rows are identical. Null texts form one group with no text bytes or tokens.
    Ties go to the lowest shard, so results are deterministic. With too few groups the trailing shards stay
    empty, and with empty input all do. A single text is never split, so an oversized one overfills its shard.

    At most `4 * BUNDLES_PER_SHARD * n_shards` aggregate rows are collected, regardless of corpus size.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    size = (coalesce(octet_length("text"), lit(0)) + ROW_OVERHEAD_BYTES).cast("long")
    tokens = (
        word_count("text") if tokens is None else coalesce(tokens.cast("long"), lit(0))
    )
    group_hash = xxhash64("text", size)
    doc_hash = xxhash64("doc_id", "text")
    n_buckets = n_shards * BUNDLES_PER_SHARD
    key, item_col, cell_col, rank_col, cell_offset_col, piece_col = (
        unique_column_name(documents, base_name)
        for base_name in ("group_key", "item", "cell", "rank", "before", "piece")
    )
    metrics = documents.select(group_hash, doc_hash, size, tokens, lit(1).cast("long"))
    metrics = materialize(metrics.toDF(key, "member", *DIMENSION_WEIGHTS))
    totals = metrics.agg(*_dimension_sums()).first()
    heavy_groups = materialize(
        _find_heavy_groups(metrics, key, totals, n_buckets)
    ).withColumnRenamed("n_cells", cell_col)
    cells_per_bucket = math.ceil(
        2 * (totals["bytes"] or 1) / n_buckets / BYTES_PER_CELL
    )

    def with_cells(df: DataFrame, doc_hash: Column) -> DataFrame:
        # The square root spreads bucket sizes up to twice the mean; the smallest are packed last to even out the shards.
        bucket = floor(sqrt(hash_fraction(key)) * n_buckets)
        partition_columns = {
            item_col: when(isnull(cell_col), bucket).otherwise(col(key)),
            cell_col: pmod(doc_hash, coalesce(cell_col, lit(cells_per_bucket))),
        }
        return (
            Lookup(heavy_groups, key, max_bytes=16 * len(DIMENSION_WEIGHTS) * n_buckets)
            .join_to(df, "left")
            .withColumns(partition_columns)
        )

    cells = (
        with_cells(metrics, col("member"))
        .groupBy(item_col, cell_col)
        .agg(*_dimension_sums())
    )
    cell_offset = F.sum("rows").over(
        Window.partitionBy(item_col).orderBy(cell_col)
    ) - col("rows")
    cells = materialize(cells.withColumn(cell_offset_col, cell_offset))
    pieces_pdf = _pack_into_shards(
        cells.groupBy(col(item_col).alias("item"))
        .agg(*_dimension_sums())
        .toArrow()
        .to_pandas(),
        n_shards,
    )
    pieces = documents.sparkSession.createDataFrame(
        pa.Table.from_pandas(pieces_pdf, preserve_index=False)
    )
    pieces = pieces.select(
        col("item").alias(item_col), struct(_PIECE_COLUMNS).alias(piece_col)
    )

    rank_in_cell = (
        row_number().over(Window.partitionBy(item_col, cell_col).orderBy(doc_hash)) - 1
    )
    docs_with_cells = with_cells(
        documents.withColumns({"size": size, key: group_hash}), doc_hash
    )
    # Cell sizes are already bounded, so there is no need to scan the documents for skewed keys.
    docs_with_cells = Lookup(
        cells.select(item_col, cell_col, cell_offset_col), item_col, cell_col
    ).join_to(docs_with_cells, same_keys=cells)
    offset = col(rank_col) - col(piece_col)["first_rank"]
    return (
        Lookup(pieces, item_col, max_bytes=64 * len(pieces_pdf))
        .join_to(
            docs_with_cells.withColumn(rank_col, col(cell_offset_col) + rank_in_cell)
        )
        .where((offset >= 0) & (offset < col(piece_col)["rows"]))
        .withColumns(
            {
                "shard": col(piece_col)["shard"].cast("int"),
                "slot": col(piece_col)["first_slot"] + offset,
            }
        )
        .drop(key, item_col, cell_col, rank_col, cell_offset_col, piece_col)
    )


def write_shards(
    sharded_docs: DataFrame, path: str, file_bytes: int = 512 * 1024 * 1024
) -> None:
    """Write the output of `assign_shards` to the new directory `path` as Parquet, partitioned by shard.

    Reading a shard's files in name order yields its rows in slot order. Each task writes about `file_bytes`,
    measured by `size`, regardless of the shard count. `sharded_docs` is scanned three times, so materialize it first.
    """
    n_partitions = math.ceil(
        (sharded_docs.agg(F.sum("size")).first()[0] or 1) / file_bytes
    )
    sorted_docs = sharded_docs.repartitionByRange(
        n_partitions, "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path)


def pack(demands: np.ndarray, n_bins: int, dimension_weights: np.ndarray) -> np.ndarray:
    """Return the bin index for each row of `demands`, whose columns are the dimensions to balance.

    Each bin's capacity is an equal share of every dimension. Items are placed largest first, each in the
    bin that maximizes the dot product of its demand and the bin's residual capacity. Only bins that fit
    the item in the first dimension are eligible or, if none do, those with the most capacity left in it.
    """
    scaled_demands = demands * n_bins / np.maximum(demands.sum(axis=0), 1)
    residual = np.ones((n_bins, demands.shape[1]))
    bins = np.zeros(len(demands), np.int64)
    for item in np.argsort(-(scaled_demands @ dimension_weights), kind="stable"):
        free_capacity = residual[:, 0].clip(min=0)
        is_eligible = free_capacity >= min(scaled_demands[item, 0], free_capacity.max())
        bins[item] = np.argmax(
            np.where(
                is_eligible,
                residual @ (scaled_demands[item] * dimension_weights),
                -np.inf,
            )
        )
        residual[bins[item]] -= scaled_demands[item]
    return bins


def _find_heavy_groups(
    metrics: DataFrame, key: str, totals: Row, n_buckets: int
) -> DataFrame:
    """Return groups larger than an average bucket, with their `n_cells`. Fewer than `n_buckets` qualify per dimension."""
    bucket_ratios = {
        name: col(name) / (totals[name] or 1) * n_buckets for name in DIMENSION_WEIGHTS
    }
    n_cells = ceil(greatest(bucket_ratios["rows"], col("bytes") / BYTES_PER_CELL))
    groups = metrics.groupBy(key).agg(*_dimension_sums())
    return groups.where(greatest(*bucket_ratios.values()) > 1).select(
        key, n_cells.alias("n_cells")
    )


def _pack_into_shards(items: pd.DataFrame, n_shards: int) -> pd.DataFrame:
    """Pack items into shards, splitting oversized ones, and map each piece's rank range to a shard and first slot."""
    items, capacity = items.sort_values("item"), math.ceil(
        items["bytes"].sum() / n_shards
    )
    n_pieces = np.ceil(items["bytes"] * BUNDLES_PER_SHARD / capacity).clip(
        upper=items["rows"]
    )
    n_pieces = n_pieces.where(items["bytes"] > capacity, 1).to_numpy(np.int64)

    pieces = (
        items.assign(n_pieces=n_pieces)
        .iloc[run_indices(n_pieces)]
        .reset_index(drop=True)
    )
    first_rank, end_rank = (
        (positions_in_runs(n_pieces) + offset) * pieces["rows"] // pieces["n_pieces"]
        for offset in (0, 1)
    )
    demands = pieces[list(DIMENSION_WEIGHTS)].mul(
        (end_rank - first_rank) / pieces["rows"], axis=0
    )
    shards = pack(
        demands.to_numpy(), n_shards, np.array(list(DIMENSION_WEIGHTS.values()))
    )

    pieces = pieces.assign(
        first_rank=first_rank, rows=end_rank - first_rank, shard=shards
    )
    return pieces.assign(
        first_slot=pieces.groupby("shard")["rows"].cumsum() - pieces["rows"]
    )[["item", *_PIECE_COLUMNS]]


def _dimension_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in DIMENSION_WEIGHTS]
