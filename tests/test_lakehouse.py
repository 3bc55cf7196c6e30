"""Test the lakehouse layers, from raw CSV to export, and their orchestration."""

import math
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.comparison import assert_same_rows, run_sql_definition, to_arrow
from tests.failures import Crash
from tests.made_up import (
    make_archive_rows,
    make_bronze_df,
    csv_line,
    make_df,
    make_report,
    write_dataset,
)
from tests.settings import configured
from wakeline.cli import discover_queries
from wakeline.dataset import Dataset
from wakeline.plans import gold, queries
from wakeline.plans.comparison import diff_versions
from wakeline.plans.refresh import (
    Lakehouse,
    RefreshJournal,
    StageFailedError,
    refresh,
    build_refresh_stages,
    resume,
    summarize_stages,
)
from wakeline.plans.silver import to_silver_columns, to_silver, write_silver
from wakeline.schemas import (
    CSV_LINES_SCHEMA,
    FACT_SCHEMA,
    FEED_SCHEMA,
    KEYED_FACT_SCHEMA,
    REPORT_KEY,
)
from wakeline.session import FORMAT_SETTING, ROOT_SETTING, ObjectStore
from wakeline.sources.feed_csv import read_feed
from wakeline.sources.line_archive import parse_lines, restore_files
from wakeline.storage.releases import Releases
from wakeline.storage.table import MissingTableError, SchemaMismatchError
from wakeline.streaming.sources import read_restored_csv_stream


def write_raw_csv(output_dir: Path, *lines: str) -> str:
    (output_dir / "feed.csv").write_text(
        "\n".join(["any,header,will,do", *lines]), encoding="utf-8"
    )
    return str(output_dir / "feed.csv")


def sizes(tables: dict) -> list[int]:
    return [table.read().count() for table in tables.values()]


def test_malformed_lines_are_parsed_permissively(spark, tmp_path):
    # These lines are intentionally malformed.
    lines = ["a,Class A,Unknown,1.5", 'b, padded , 7,"7,5"', "", "  "]
    lines += ['c,"x, ""y""",7,1e1' + "," * 40, "any,header,will,do"]
    feed_df = read_feed(spark, write_raw_csv(tmp_path, *lines)).select(
        "timestamp", "type_of_mobile", "mmsi", "latitude"
    )
    assert feed_df.collect() == [
        ("a", "Class A", None, 1.5),
        ("b", " padded ", None, None),
        ("c", 'x, "y"', 7, 10.0),
        ("any", "header", None, None),
    ]


def test_archived_files_are_restored_line_for_line(spark, tmp_path):
    lines = [f"line {i} " for i in range(25)] + ["", '"ø,']
    archive_df = make_df(
        spark,
        reversed(make_archive_rows("a.csv", lines, header="head")),
        CSV_LINES_SCHEMA,
    )
    restore_files(archive_df, str(tmp_path / "whole"))
    (file,) = (tmp_path / "whole").rglob("part-*.txt")
    assert file.read_text(encoding="utf-8").splitlines() == ["head", *lines]


def test_file_is_restored_in_line_ranges_with_header_only_in_first(spark, tmp_path):
    line_numbers = [1, 2, 50_000, 50_001, 50_002, 500_007]
    lines = [
        "head",
        *(csv_line(make_report(mmsi=line_number)) for line_number in line_numbers[1:]),
    ]
    raw_dir = tmp_path / "raw"
    restore_files(
        spark.createDataFrame(
            [("a.csv", *line) for line in zip(line_numbers, lines)], CSV_LINES_SCHEMA
        ),
        str(raw_dir),
    )
    parts = [
        file.read_text(encoding="utf-8").splitlines()
        for file in sorted(raw_dir.rglob("part-*.txt"))
    ]
    assert parts == [lines[:3], lines[3:5], lines[5:]]
    assert (
        sorted(row.mmsi for row in read_feed(spark, str(raw_dir)).collect())
        == line_numbers[1:]
    )
    writer = read_restored_csv_stream(
        spark, str(raw_dir), files_per_batch=2
    ).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "rows"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    streamed_df = spark.read.parquet(str(tmp_path / "rows")).select("file_name", "mmsi")
    assert sorted(streamed_df.collect()) == [
        ("a.csv", line_number) for line_number in line_numbers[1:]
    ]


@pytest.mark.parametrize("split_bytes", ["128m", "100"])
def test_file_and_archive_readers_skip_first_line_and_blank_lines(
    spark, tmp_path, split_bytes
):
    lines = [
        csv_line(make_report(1)),
        "\t",
        csv_line(make_report(2)),
        " \x01",
        "",
        csv_line(make_report(3)),
    ]
    files = [
        make_archive_rows(f"{i}.csv", lines, header)
        for i, header in enumerate(["a,b", "\t", "", " ", lines[0]])
    ]
    archive_df = make_df(
        spark, [row for file in files for row in file], CSV_LINES_SCHEMA
    )
    restore_files(archive_df, str(tmp_path))
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": "2",
    }
    with configured(
        spark, settings | {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        feed_table = to_arrow(read_feed(spark, str(tmp_path)))
    assert feed_table.num_rows == 3 * len(files)
    assert_same_rows(feed_table, parse_lines(archive_df).select(FEED_SCHEMA.names))


def test_deduplication_keeps_minimum_row_regardless_of_input_order(spark):
    reports = [make_report(mmsi=1, sog=sog) for sog in (None, 2.0, math.nan, 1.0)]
    reports += [
        make_report(mmsi=2, latitude=None, navigational_status=label)
        for label in ("A", " Z")
    ]
    reports += [
        make_report(mmsi=3, latitude=zero, sog=sog)
        for zero, sog in ((0.0, 5.0), (-0.0, 4.0))
    ]
    reports += [make_report(mmsi=None), make_report(mmsi=4, timestamp="no clock")]
    for rows in (reports, reports[::-1]):
        deduplicated_df = to_silver(make_bronze_df(spark, rows)).select(
            "mmsi", "sog", "navigational_status"
        )
        assert sorted(deduplicated_df.collect()) == [
            (1, 1.0, None),
            (2, None, "z"),
            (3, 4.0, None),
        ]


@pytest.mark.parametrize("columns", [(), ("sog",), ("ship_type", "imo"), ("eta_ts",)])
def test_silver_column_subset_matches_full_table(spark, awkward_data, columns):
    bronze_df = Dataset(spark, awkward_data).bronze()
    assert_same_rows(
        to_silver_columns(bronze_df, columns),
        to_silver(bronze_df).select(*REPORT_KEY, *columns),
    )


@pytest.mark.parametrize("name", ["daily_traffic", "status_durations", "eta_accuracy"])
def test_queries_read_stored_silver(spark, awkward_data, tmp_path, name):
    dataset = Dataset(spark, awkward_data)
    no_bronze_dir = write_dataset(tmp_path, ports=to_arrow(dataset.ports()).to_pylist())
    write_silver(dataset.bronze(), f"{no_bronze_dir}/silver.parquet")
    assert_same_rows(
        discover_queries()[name](spark, no_bronze_dir),
        run_sql_definition(name, awkward_data),
    )
    assert queries.bronze_to_silver(spark, no_bronze_dir).isEmpty()


def test_daily_traffic_reads_stored_gold(spark, awkward_data, tmp_path):
    silver = write_silver(
        Dataset(spark, awkward_data).bronze(), str(tmp_path / "silver")
    )
    for build in (gold.build_dimensions, gold.build_keyed_fact):
        build(spark, silver.path, str(tmp_path / "gold"))
    assert_same_rows(
        discover_queries()["daily_traffic"](spark, str(tmp_path)),
        run_sql_definition("daily_traffic", awkward_data),
    )


def drop_movement_id(fact_df):
    assert fact_df.select("movement_id").dropna().distinct().count() == fact_df.count()
    return fact_df.drop("movement_id")


def test_facts_match_silver_rows_and_have_unique_ids(spark, any_data):
    expected = run_sql_definition("keyed_reports", any_data)
    assert_same_rows(
        drop_movement_id(queries.silver_to_gold_fact(spark, any_data)),
        expected.select(FACT_SCHEMA.names[1:]),
    )
    assert_same_rows(
        drop_movement_id(queries.fact_with_keys(spark, any_data)),
        expected.select(KEYED_FACT_SCHEMA.names[1:]),
    )


def test_full_refresh_exports_cleaned_feed(spark, any_data):
    fact_df = drop_movement_id(queries.full_refresh(spark, any_data))
    assert_same_rows(
        fact_df.drop("date_id"),
        run_sql_definition("csv_silver", any_data).select(FACT_SCHEMA.names[1:]),
    )
    assert all(
        f"{row['timestamp']:%Y%m%d%H%M%S}".zfill(14) == row["date_id"]
        for row in to_arrow(fact_df).to_pylist()
    )


def test_compacted_silver_has_one_file_per_small_partition(spark, any_data):
    partitions_df = queries.silver_compaction(spark, any_data).filter(
        "files_before >= n_loads AND files_after = 1"
    )
    assert_same_rows(
        partitions_df.drop("files_before", "files_after"),
        run_sql_definition("date_contents", any_data),
    )


def test_refresh_overwrites_existing_tables(spark, tmp_path):
    lake = Lakehouse(str(tmp_path / "lake"), "orc")
    exports = gold.get_exported_tables(spark, lake.gold_path)
    refresh(
        spark,
        write_raw_csv(
            tmp_path, csv_line(make_report(0, ship_type="70")), csv_line(make_report(1))
        ),
        lake,
    )
    assert sizes(exports) == [2, 2, 1, 2, 2]
    for name, table in gold.get_gold_tables(spark, lake.gold_path, "orc").items():
        assert_same_rows(
            spark.read.parquet(exports[name].path), spark.read.orc(table.path)
        )
    refresh(spark, write_raw_csv(tmp_path), lake)
    assert sizes(exports) == [0] * 5
    assert all(
        spark.read.parquet(table.path).schema == table.schema
        for table in exports.values()
    )


def test_dimensions_and_fact_build_concurrently_and_failed_table_is_unchanged(
    spark, tmp_path, monkeypatch
):
    lake = Lakehouse(str(tmp_path / "lake"))
    start_barrier = Barrier(2, timeout=120)
    refresh(spark, write_raw_csv(tmp_path, csv_line(make_report(0))), lake)

    def patch_build(name: str, transform):
        model = gold.GOLD_MODEL[name]

        def build(silver_df):
            start_barrier.wait()
            return transform(model.build(silver_df))

        monkeypatch.setitem(gold.GOLD_MODEL, name, model._replace(build=build))

    patch_build(
        "dim_time", lambda df: df.withColumn("time", raise_error("lost").cast("string"))
    )
    patch_build(gold.FACT_TABLE, lambda df: df)
    with pytest.raises(StageFailedError, match="dimensions"):
        refresh(
            spark,
            write_raw_csv(
                tmp_path, csv_line(make_report(0, 1)), csv_line(make_report(1, 2))
            ),
            lake,
        )
    assert sizes(gold.get_gold_tables(spark, lake.gold_path)) == [1, 1, 2, 1, 2]
    assert sizes(gold.get_exported_tables(spark, lake.gold_path)) == [1] * 5


def test_refresh_uses_file_system_and_format_from_session_config(
    spark, awkward_data, tmp_path
):
    settings = {
        "fs.viewfs.mounttable.bucket.link./lake": tmp_path.as_uri(),
        ROOT_SETTING: "viewfs://bucket/lake",
        FORMAT_SETTING: "orc",
    }
    with configured(spark, settings):
        tables = {
            row.table_name: row
            for row in queries.object_store_refresh(spark, awkward_data).collect()
        }
    assert tables["silver"][1:] == (
        run_sql_definition("csv_silver", awkward_data).num_rows,
        "viewfs",
        "orc",
        "/silver/ais_clean",
    )
    assert len(tables) == len(list(tmp_path.rglob("_SUCCESS"))) == 12


def test_object_store_reads_environment_and_omits_credentials_from_repr():
    # These are dummy credentials for testing.
    environment = {
        "WAKELINE_S3_ENDPOINT": "https://store.example",
        "WAKELINE_S3_ACCESS_KEY": "made-up-user",
        "WAKELINE_S3_SECRET_KEY": "made-up-secret",
        "WAKELINE_S3_PATH_STYLE": "False",
    }
    store = ObjectStore.from_environment(environment)
    assert store.settings() == {
        "spark.hadoop.fs.s3a.endpoint": "https://store.example",
        "spark.hadoop.fs.s3a.access.key": "made-up-user",
        "spark.hadoop.fs.s3a.secret.key": "made-up-secret",
        "spark.hadoop.fs.s3a.path.style.access": "false",
    }
    assert "made-up" not in repr(store)
    assert ObjectStore.from_environment({}) is None
    with pytest.raises(ValueError, match="both"):
        ObjectStore("https://store.example", access_key="made-up-user")


def test_gold_build_rejects_non_silver_schema(spark, tmp_path):
    make_bronze_df(spark, [make_report()]).write.parquet(str(tmp_path / "bronze"))
    with pytest.raises(SchemaMismatchError, match="eta_ts is missing"):
        gold.build_fact(spark, str(tmp_path / "bronze"), str(tmp_path / "gold"))


def test_export_writes_nothing_when_gold_table_is_missing(spark, tmp_path):
    gold.write_gold(
        to_silver(make_bronze_df(spark, [make_report()])),
        str(tmp_path),
        gold.DIMENSION_TABLES,
    )
    with pytest.raises(MissingTableError, match=gold.FACT_TABLE):
        gold.export_gold(spark, str(tmp_path))
    assert not list(tmp_path.glob("*.parquet"))


def test_refresh_resumes_from_failed_stage(spark, tmp_path):
    lake = Lakehouse(str(tmp_path / "lake"))
    stages = build_refresh_stages(
        spark, write_raw_csv(tmp_path, csv_line(make_report())), lake
    )
    remaining_failures = {"silver": 1, "fact": 2}

    def inject_failures(stage):
        def run():
            stage.run()
            if remaining_failures.get(stage.name):
                remaining_failures[stage.name] -= 1
                raise Crash

        return stage._replace(run=run)

    with pytest.raises(Crash):
        resume(
            [inject_failures(stage) for stage in stages],
            RefreshJournal(spark, lake.journal_path("a")),
            retry_delay=0,
        )
    assert not list(Path(lake.gold_path).glob("*.parquet"))
    silver_files = set(Path(lake.silver_path).iterdir())

    journal = RefreshJournal(spark, lake.journal_path("a"))
    resume(stages, journal)
    assert set(Path(lake.silver_path).iterdir()) == silver_files
    assert summarize_stages(stages, journal).collect() == [
        ("bronze", 1, 1, 1, 1),
        ("silver", 2, 1, 1, 1),
        ("dimensions", 1, 1, 4, 4),
        ("fact", 3, 2, 1, 1),
        ("export", 1, 2, 5, 5),
    ]


def test_gold_is_published_atomically(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    old_df, new_df = (
        to_silver(
            make_bronze_df(spark, [make_report(mmsi, mmsi) for mmsi in range(n_rows)])
        )
        for n_rows in (1, 3)
    )

    def get_published_state():
        version, tables = gold.open_published_gold(releases)
        return version, sizes(tables)

    with pytest.raises(FileNotFoundError):
        get_published_state()
    gold.publish_gold(old_df, releases, 9)
    with pytest.raises(PySparkException):
        gold.publish_gold(
            new_df.withColumn("sog", raise_error("lost").cast("double")), releases, 10
        )
    assert get_published_state() == (9, [1, 1, 1, 1, 1])
    gold.publish_gold(new_df, releases, 10)
    gold.publish_gold(old_df, releases, 10)
    assert get_published_state() == (10, [1, 1, 3, 3, 3])


def test_diff_lists_changed_columns_after_normalization(spark):
    old_rows = [
        make_report(mmsi=1),
        make_report(mmsi=2, latitude=None, sog=1.0),
        make_report(mmsi=3, ship_type="Tug", rot=math.nan),
    ]
    new_rows = [
        make_report(mmsi=4),
        make_report(mmsi=2, latitude=None, eta="01/03/2024 10:00"),
        old_rows[2] | {"ship_type": " TUG"},
    ]
    diff_df = diff_versions(
        *(to_silver(make_bronze_df(spark, rows)) for rows in (old_rows, new_rows))
    )
    assert sorted(
        diff_df.select("mmsi", "change_kind", "changed_columns").collect()
    ) == [
        (1, "removed", None),
        (2, "changed", "sog,eta,eta_ts"),
        (4, "added", None),
    ]
