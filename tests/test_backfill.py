"""Tests that multi-load backfills and compaction minimize shuffling."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, input_file_name, raise_error, when

from tests.comparison import assert_same_rows
from tests.made_up import day, make_loads_df, make_report
from wakeline.plans import backfill
from wakeline.plans.silver import to_silver
from wakeline.schemas import DATE, LONG, SILVER_SCHEMA, build_schema
from wakeline.storage.compaction import compact, files_per_partition
from wakeline.storage.table import Table, keep_layout


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames saved within the block, partitioned as written. The list is populated on exit."""
    with patch.object(
        DataFrameWriter, "save", autospec=True, side_effect=DataFrameWriter.save
    ) as mock_save:
        written_dfs = []
        yield written_dfs
        written_dfs.extend(call.args[0]._df for call in mock_save.call_args_list)


@pytest.fixture
def scattered(spark, tmp_path) -> Table:
    """Create a table with two daily partitions, each holding 3,000 rows in twelve small files."""
    table = Table(
        spark,
        str(tmp_path / "small files"),
        build_schema(id=LONG, day=DATE),
        partition_by="day",
    )
    df = spark.range(6_000, numPartitions=12).selectExpr(
        "id", "date_add(DATE '2024-03-01', int(id % 2)) AS day"
    )
    table.overwrite(df, keep_layout)
    return table


def test_reports_with_typical_load_delay_are_shuffled_once(spark, tmp_path, capsys):
    on_time_reports = [make_report(second, load_date=day(1)) for second in range(20)]
    loads_df = make_loads_df(
        spark, [*on_time_reports, make_report(20, mmsi=2, load_date=day(3))]
    )
    with recorded_writes() as written_dfs:
        backfill.store_silver_by_load(loads_df, str(tmp_path / "silver"))
    (written_df,) = written_dfs
    assert len(written_df.collect()) == 21
    written_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (plan.count("- Exchange "), plan.count("- ReusedExchange ")) == (2, 1)

    repartition_inputs = []
    with patch.object(
        backfill,
        "tasks_per_value",
        return_value=lambda df: repartition_inputs.append(df) or df,
    ):
        backfill.store_silver_by_load(loads_df, str(tmp_path / "again"))
    assert [row.mmsi for df in repartition_inputs for row in df.collect()] == [2]


@pytest.mark.parametrize("rows_per_task", [20, 1_000])
def test_each_report_is_written_to_a_file_for_its_earliest_load(
    spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(backfill, "ROWS_PER_TASK", rows_per_task)
    on_time_reports = [make_report(second) for second in range(0, 172_800, 2_000)]
    updated_reports = [
        make_report(5, mmsi=2, latitude=None, sog=9.0),
        make_report(5, mmsi=2, latitude=None, sog=1.0, load_date=day(4)),
    ]
    late_reports = [
        make_report(6, mmsi=3, load_date=day(3), sog=2.0),
        make_report(6, mmsi=3, load_date=day(2)),
    ]
    hot_key_reports = [
        make_report(
            7, mmsi=4, latitude=n % 2.0, sog=100.0 - n, load_date=day(1 + n % 3)
        )
        for n in range(60)
    ]
    loads_df = make_loads_df(
        spark,
        [
            *on_time_reports,
            *updated_reports,
            *late_reports,
            *hot_key_reports,
            make_report(8, mmsi=None),
        ],
    )
    silver_df = backfill.store_silver_by_load(loads_df, str(tmp_path / "silver")).read()
    assert_same_rows(
        silver_df.select(SILVER_SCHEMA.names),
        to_silver(loads_df).select(SILVER_SCHEMA.names),
    )
    delays_df = silver_df.select(
        "mmsi", datediff("load_date", "report_date")
    ).distinct()
    assert sorted(delays_df.collect()) == [(1, 0), (2, 0), (3, 2), (4, 1)]
    file_load_dates = (
        silver_df.select(input_file_name().alias("file"), "load_date")
        .distinct()
        .collect()
    )
    assert len({row.file for row in file_load_dates}) == len(file_load_dates)


def test_keeps_report_with_null_load_date(spark, tmp_path):
    loads_df = make_loads_df(
        spark, [make_report(0), make_report(1), make_report(2, load_date=None)]
    )
    assert (
        backfill.store_silver_by_load(loads_df, str(tmp_path / "silver")).read().count()
        == 3
    )


def test_skewed_vessel_timestamp_key_is_split_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(backfill, "ROWS_PER_TASK", 50)
    loads_df = make_loads_df(spark, [make_report(latitude=n / 10) for n in range(400)])
    silver_df = backfill.store_silver_by_load(loads_df, str(tmp_path / "silver")).read()
    rows_per_file = [
        n_rows for _, n_rows in silver_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 400
    assert max(rows_per_file) < 100


def test_compacts_small_files_evenly_without_shuffle_or_sort(scattered, capsys):
    n_bytes = files_per_partition(scattered).agg(F.max("n_bytes")).first()[0]
    with recorded_writes() as written_dfs:
        assert compact(scattered, ["id"], target_bytes=n_bytes // 3 + 1) == [
            "2024-03-01",
            "2024-03-02",
        ]
    for df in written_dfs:
        df.explain()
    plans = capsys.readouterr().out
    assert "FileScan" in plans and "Exchange" not in plans and "Sort" not in plans
    assert [
        n_rows
        for _, n_rows in scattered.read().groupBy(input_file_name()).count().collect()
    ] == [1_000] * 6
    assert sorted((row.id, row.day.day) for row in scattered.read().collect()) == [
        (n, 1 + n % 2) for n in range(6_000)
    ]


def test_no_partition_is_replaced_if_any_rewrite_fails(scattered):
    def read_with_injected_failure(partition: str) -> DataFrame:
        return scattered.read_partitions([partition]).filter(
            when(col("id") == 1, raise_error("lost")).isNull()
        )

    original_files = set(scattered.read().inputFiles())
    with pytest.raises(PySparkException):
        scattered.rewrite_each(read_with_injected_failure, scattered.partitions())
    assert set(scattered.read_for_update().inputFiles()) == original_files
