"""File compaction for partitioned tables, where frequent loads create many small files."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    greatest,
    lit,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
)

from wakeline.storage.table import PLAIN_FORMATS, Layout, Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def files_per_partition(table: Table) -> DataFrame:
    """Return each partition's `n_files`, `n_bytes` and `largest_file` from the listing, without opening any file."""
    return _list_partition_files(table).drop("names")


def tasks_per_value(
    column: str, n_tasks: Mapping[str, int], hash_columns: Sequence[str]
) -> Layout:
    """Return a layout that gives each value of `column` its own `n_tasks[value]` write tasks.

    Rows are assigned to their value's tasks by a deterministic hash of `hash_columns`, so a retried
    task receives the same rows.
    """
    task_counts = list(n_tasks.values())
    offsets = list(accumulate(task_counts, initial=0))

    def repartition_by_value(df: DataFrame) -> DataFrame:
        if not task_counts:
            return df
        value_index = array_position(
            lit(list(n_tasks)), col(column).cast("string")
        ).cast("int")
        bucket = pmod(F.hash(*hash_columns), element_at(lit(task_counts), value_index))
        return df.repartitionById(
            offsets[-1], element_at(lit(offsets), value_index) + bucket
        )

    return repartition_by_value


def compact(
    table: Table, key_columns: Sequence[str], target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Rewrite and return the partitions with too many files for their size, or a file over twice `target_bytes`.

    Small files are merged whole, without a shuffle. If a file is too large for that to give even sizes, the rows
    are hash-partitioned by `key_columns`, which uniquely identify a row. The data is unchanged, and readers see
    every row even if compaction is interrupted.
    """
    if table.table_format not in PLAIN_FORMATS:
        raise ValueError(
            f"Tables in {table.table_format} format are compacted by their own command"
        )
    table.recover()
    target_files = greatest(ceil(col("n_bytes") / target_bytes), lit(1))
    candidates = _list_partition_files(table).filter(
        (col("n_files") > target_files) | (col("largest_file") > 2 * target_bytes)
    )
    compaction_plan = dict(
        candidates.select(
            col(table.partition_by).cast("string"),
            struct(target_files, "largest_file", "names"),
        ).collect()
    )

    def rebalance_partition(partition: str) -> DataFrame:
        n_files, max_file_bytes, file_names = compaction_plan[partition]
        if n_files == 1 or max_file_bytes <= target_bytes / 2:
            # Assign files round-robin in size order, so group sizes differ by at most the largest file's size.
            return table.read_file_groups(
                partition, [file_names[i::n_files] for i in range(n_files)]
            )
        return tasks_per_value(table.partition_by, {partition: n_files}, key_columns)(
            table.read_partitions([partition])
        )

    if compaction_plan:
        table.rewrite_each(rebalance_partition, compaction_plan)
    return sorted(compaction_plan)


def _list_partition_files(table: Table) -> DataFrame:
    """Return the `files_per_partition` statistics plus `names`, the file names sorted by ascending size."""
    listing = table.spark.read.format("binaryFile").load(
        table.path, recursiveFileLookup=True
    )
    partition_value = regexp_extract("path", f"/{table.partition_by}=([^/]+)/[^/]+$", 1)
    partition_column = partition_value.cast(
        table.schema[table.partition_by].dataType
    ).alias(table.partition_by)
    file_info = struct("length", substring_index("path", "/", -1).alias("name"))
    return listing.groupBy(partition_column).agg(
        count("*").alias("n_files"),
        F.sum("length").alias("n_bytes"),
        F.max("length").alias("largest_file"),
        sort_array(collect_list(file_info))["name"].alias("names"),
    )
