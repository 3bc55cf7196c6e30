"""Test that tables reject schema drift and recover from interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from tests.comparison import assert_same_rows
from tests.failures import Crash, crash_during_rewrite
from wakeline.schemas import DATE, LONG, STRING, build_schema
from wakeline.storage.compaction import compact, files_per_partition
from wakeline.storage.scratch import LoopState, materialize, get_shared_folder
from wakeline.storage.snapshots import EmptySnapshotError, Snapshots
from wakeline.storage.table import MissingTableError, SchemaMismatchError, Table

SCHEMA = build_schema(id=LONG, note=STRING, day=DATE)


def make_range_df(
    spark, first_id: int, last_id: int, day: str = "2024-03-01"
) -> DataFrame:
    return spark.range(first_id, last_id + 1).selectExpr(
        "id", "md5(string(id)) AS note", f"DATE '{day}' AS day"
    )


def ids(df: DataFrame) -> list[int]:
    return sorted(row.id for row in df.select("id").collect())


@pytest.fixture
def table(spark, tmp_path) -> Table:
    seeded_table = Table(spark, str(tmp_path / "table"), SCHEMA, partition_by="day")
    seeded_table.overwrite(
        make_range_df(spark, 1, 2).union(make_range_df(spark, 3, 4, "2024-03-02"))
    )
    return seeded_table


def list_partition_files(table: Table, day: str) -> set[Path]:
    return set(Path(table.path, f"day={day}").glob("part-*"))


@pytest.mark.parametrize(
    ("columns", "offending"),
    [
        (["id", "day"], ["note"]),
        (["*", "1 AS remark"], ["remark"]),
        (["int(id) AS id", "note", "day"], ["id"]),
        (["id", "note AS Note", "day"], ["Note", "note"]),
        (["*", "note"], ["note"]),
    ],
)
def test_schema_drift_is_rejected_before_writing(spark, table, columns, offending):
    for write in (table.overwrite, table.append, table.overwrite_partitions):
        with pytest.raises(SchemaMismatchError, match=offending[0]) as exc_info:
            write(make_range_df(spark, 8, 9).selectExpr(*columns))
        assert exc_info.value.columns == offending
    assert ids(table.read()) == [1, 2, 3, 4]


def test_empty_table_keeps_schema_and_missing_table_raises(spark, table):
    table.overwrite(make_range_df(spark, 1, 0).select("day", "note", "id"))
    assert (table.read().schema, table.read().count()) == (SCHEMA, 0)
    with pytest.raises(MissingTableError):
        Table(spark, f"{table.path}_not", SCHEMA).read()


def test_merge_rewrites_only_affected_partitions(spark, table):
    unaffected_files = list_partition_files(table, "2024-03-02")
    table.merge(
        make_range_df(spark, 5, 5).union(make_range_df(spark, 6, 6, "0001-01-01")),
        DataFrame.unionByName,
    )
    assert ids(table.read()) == [1, 2, 3, 4, 5, 6]
    assert list_partition_files(table, "2024-03-02") == unaffected_files
    assert not list(Path(f"{table.path}.staging").iterdir())


def test_rewrite_can_empty_partition(table):
    table.rewrite(table.read().filter("id = 3"), ["2024-03-01", "2024-03-02"])
    assert ids(table.read()) == [3]


def test_rewrite_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="2024-03-01"):
        table.rewrite(make_range_df(spark, 9, 9), ["2024-03-02"])
    assert ids(table.read_for_update()) == [1, 2, 3, 4]


@pytest.mark.parametrize("partitions", [None, ["2024-03-01", "2024-03-02"]])
def test_rewrite_failure_during_staging_leaves_table_unchanged(table, partitions):
    failing_df = table.read().withColumn(
        "note", when(col("id") == 4, raise_error("lost")).otherwise("new")
    )
    with pytest.raises(PySparkException):
        table.rewrite(failing_df, partitions)
    assert ids(table.read().filter("note <> 'new'")) == [1, 2, 3, 4]
    assert not list(Path(f"{table.path}.staging").iterdir())


@pytest.mark.parametrize(
    ("is_whole", "after_moves"), [(True, 0), (False, 0), (False, 1)]
)
def test_rewrite_interrupted_during_swap_reads_consistently_and_recovers_once(
    spark, table, is_whole, after_moves
):
    new_df = make_range_df(spark, 5, 5).union(make_range_df(spark, 6, 6, "2024-03-03"))
    with crash_during_rewrite(after_moves), pytest.raises(Crash):
        table.rewrite(
            new_df, None if is_whole else ["2024-03-01", "2024-03-02", "2024-03-03"]
        )
    assert ids(table.read_checked()) == [5, 6]
    assert table.partitions() == ["2024-03-01", "2024-03-03"]
    assert ids(table.read_partitions(["2024-03-02", "2024-03-03"])) == [6]
    table.append(make_range_df(spark, 7, 7))
    assert (
        ids(table.read_for_update()) == ids(spark.read.parquet(table.path)) == [5, 6, 7]
    )


def test_overwrite_keeps_backup_of_replaced_rows(spark, table):
    table.overwrite(make_range_df(spark, 9, 9))
    (backup_dir,) = Path(f"{table.path}.replaced").iterdir()
    assert ids(spark.read.parquet(str(backup_dir))) == [1, 2, 3, 4]


def test_compaction_uses_target_size_and_skips_compacted_partitions(spark, table):
    for first_id in range(1_000, 6_000, 1_000):
        table.append(make_range_df(spark, first_id, first_id + 999))
    original_df = materialize(table.read())
    unaffected_files = list_partition_files(table, "2024-03-02")
    n_bytes = files_per_partition(table).agg(F.max("n_bytes")).first()[0]
    assert compact(table, ["id"], target_bytes=n_bytes // 2 + 1) == ["2024-03-01"]
    assert len(list_partition_files(table, "2024-03-01")) == 2
    assert compact(table, ["id"]) == ["2024-03-01"]
    assert compact(table, ["id"]) == []
    assert len(list_partition_files(table, "2024-03-01")) == 1
    assert list_partition_files(table, "2024-03-02") == unaffected_files
    assert_same_rows(table.read(), original_df)


def test_interrupted_compaction_loses_no_data(spark, table):
    table.append(make_range_df(spark, 5, 5))
    with crash_during_rewrite(), pytest.raises(Crash):
        compact(table, ["id"])
    assert ids(table.read()) == [1, 2, 3, 4, 5]
    assert compact(table, ["id"]) == []
    assert ids(table.read()) == [1, 2, 3, 4, 5]


def test_compaction_splits_an_oversized_file(spark, table):
    table.overwrite(make_range_df(spark, 1, 8_000))
    (file,) = list_partition_files(table, "2024-03-01")
    assert compact(table, ["id"], target_bytes=file.stat().st_size // 4 + 1) == [
        "2024-03-01"
    ]
    assert (len(list_partition_files(table, "2024-03-01")), table.read().count()) == (
        4,
        8_000,
    )


def test_snapshots_support_as_of_reads_and_per_load_overwrites(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path), SCHEMA)
    for load_id, first_id, last_id in ((1, 1, 1), (10, 1, 3), (3, 7, 9), (3, 5, 6)):
        snapshots.write(make_range_df(spark, first_id, last_id), load_id)
    for load_id in (2, 3):
        with pytest.raises(EmptySnapshotError):
            snapshots.write(make_range_df(spark, 1, 0), load_id)
    assert snapshots.load_ids() == [1, 3, 10]
    assert [ids(snapshots.read_as_of(load_id)) for load_id in (0, 2, 3, 11)] == [
        [],
        [1],
        [5, 6],
        [1, 2, 3],
    ]


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_loop_state_deletes_previous_iteration_files(spark):
    state = LoopState(spark.range(3))
    initial_files = [
        Path(file.removeprefix("file://")) for file in state.rows.inputFiles()
    ]
    assert all(file.exists() for file in initial_files)
    state.advance(state.rows.selectExpr("id + 1 AS id"))
    assert ids(state.rows) == [1, 2, 3]
    assert not any(file.exists() for file in initial_files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
