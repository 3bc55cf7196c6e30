"""Test that streaming jobs count each report exactly once across restarts and batch replays."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import to_arrow
from tests.failures import Crash, crash_during_rewrite, corrupt_files
from tests.made_up import (
    make_bronze_df,
    csv_line,
    day,
    make_df,
    timestamp_at,
    make_report,
    write_parquet,
    make_zone,
)
from wakeline.schemas import LOADED_FEED_SCHEMA, SEA_ZONES_SCHEMA
from wakeline.streaming.job import StreamingJob
from wakeline.streaming.layers import BronzeStream, SilverStream
from wakeline.streaming.live import HourlyTraffic, LatestPositions, SpeedingAlerts
from wakeline.streaming.sessions import ReportingSessions
from wakeline.streaming.sources import landed_csv, landed_reports

DAY_SECONDS = 86_400


def run_stream(job: StreamingJob, base_dir: Path, source=landed_reports) -> None:
    job.start(
        source(job.table.spark, str(base_dir / "landing")), str(base_dir / "checkpoint")
    ).awaitTermination()


def run_stream_with_replay(
    job: StreamingJob, base_dir: Path, source=landed_reports
) -> None:
    """Crash between the batch write and the checkpoint commit, then restart to replay the batch."""
    process_batch = job.take_in

    def process_batch_and_crash(batch_df, batch_id):
        process_batch(batch_df, batch_id)
        raise Crash

    with patch.object(job, "take_in", process_batch_and_crash), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        run_stream(job, base_dir, source)
    run_stream(job, base_dir, source)


def stream(
    job: StreamingJob, base_dir: Path, first_batch: list[dict], second_batch: list[dict]
) -> None:
    write_parquet(
        base_dir / "landing" / "first.parquet", first_batch, LOADED_FEED_SCHEMA
    )
    run_stream(job, base_dir)
    invalid_reports = [make_report(mmsi=None), make_report(timestamp="")]
    write_parquet(
        base_dir / "landing" / "second.parquet",
        second_batch + invalid_reports,
        LOADED_FEED_SCHEMA,
    )
    run_stream_with_replay(job, base_dir)


def read_stored_rows(job: StreamingJob, *columns: str) -> list[tuple]:
    return sorted(
        tuple(row.values())
        for row in to_arrow(job.table.read().select(*columns)).to_pylist()
    )


def test_each_landed_file_is_ingested_once(spark, tmp_path):
    job = BronzeStream(spark, str(tmp_path / "table"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a 1+1.csv").write_text(
        f"header\n{csv_line(make_report())}\n\nheader\n"
    )
    run_stream(job, tmp_path, landed_csv)
    (landing_dir / "b.csv").write_text(f"\t\n{csv_line(make_report(mmsi=None))}\n\t\n")
    (landing_dir / "c.csv").write_text("header\n")
    run_stream_with_replay(job, tmp_path, landed_csv)
    files_df = job.ingested_files().drop("first_time", "last_time")
    assert sorted(files_df.collect()) == [("a 1+1.csv", 2, 1, 1), ("b.csv", 1, 0, 1)]


def test_silver_keeps_late_reports_and_drops_late_duplicates(spark, tmp_path):
    job = SilverStream(spark, str(tmp_path / "table"))
    first_batch = [
        make_report(0, 1, None, ship_type=" Tug"),
        make_report(30 * DAY_SECONDS, 2),
        make_report(30 * DAY_SECONDS, 2),
    ]
    stream(
        job,
        tmp_path,
        first_batch,
        [make_report(0, 1, None, ship_type="30"), make_report(-7_168 * DAY_SECONDS, 3)],
    )
    assert read_stored_rows(job, "mmsi", "ship_type") == [
        (1, "tug"),
        (2, None),
        (3, None),
    ]


def test_hourly_aggregates_update_without_double_counting(spark, tmp_path):
    job = HourlyTraffic(spark, str(tmp_path / "table"))
    stream(
        job,
        tmp_path,
        [make_report(5), make_report(DAY_SECONDS)],
        [
            make_report(5),
            make_report(6),
            make_report(7, 2),
            make_report(5, ship_type=" 52 "),
        ],
    )
    assert read_stored_rows(
        job, "hour_start", "ship_type_category", "n_reports", "n_vessels"
    ) == [
        (timestamp_at(0), "Other", 3, 2),
        (timestamp_at(0), "Tug", 1, 1),
        (timestamp_at(DAY_SECONDS), "Other", 1, 1),
    ]


def test_late_position_does_not_overwrite_newer_position(spark, tmp_path):
    job = LatestPositions(spark, str(tmp_path / "table"))
    second_batch = [
        make_report(5, 1, 1.0),
        make_report(99, 1, 91.0),
        make_report(9, 2, 2.0),
    ]
    stream(
        job, tmp_path, [make_report(9, mmsi, 3.0) for mmsi in (1, 2, 3)], second_batch
    )
    assert read_stored_rows(job, "mmsi", "latitude") == [(1, 3.0), (2, 2.0), (3, 3.0)]


def test_one_alert_is_raised_per_vessel_zone_and_hour(spark, tmp_path):
    square = [(9.0, 19.0), (9.0, 21.0), (11.0, 21.0), (11.0, 19.0)]
    zones_df = make_df(
        spark,
        [make_zone(1, square, 10.0), make_zone(2, square, 14.0), make_zone(3, square)],
        SEA_ZONES_SCHEMA,
    )
    job = SpeedingAlerts(spark, str(tmp_path / "table"), zones_df)
    second_batch = [
        make_report(30, sog=11.0),
        make_report(1, sog=10.0),
        make_report(2, sog=102.3),
        make_report(3, latitude=12.0, sog=50.0),
    ]
    stream(job, tmp_path, [make_report(60, sog=14.0)], second_batch)
    assert read_stored_rows(job, "zone_id", "hour_start", "first_time", "max_sog") == [
        (1, timestamp_at(0), timestamp_at(30), 14.0)
    ]


def test_late_report_merges_sessions_across_midnight(spark, tmp_path):
    job = ReportingSessions(spark, str(tmp_path / "table"))
    multi_day_reports = [
        make_report(second)
        for second in range(DAY_SECONDS + 1_700, 4 * DAY_SECONDS, 1_800)
    ]
    first_batch = [
        make_report(DAY_SECONDS - 1_900),
        *multi_day_reports,
        make_report(0, 2),
    ]
    stream(
        job,
        tmp_path,
        first_batch,
        [
            make_report(DAY_SECONDS - 100),
            make_report(DAY_SECONDS - 100),
            make_report(1_801, 2),
        ],
    )
    assert read_stored_rows(job, "mmsi", "session_start", "session_end", "n_rows") == [
        (
            1,
            timestamp_at(DAY_SECONDS - 1_900),
            timestamp_at(4 * DAY_SECONDS - 100),
            len(multi_day_reports) + 3,
        ),
        (2, timestamp_at(0), timestamp_at(0), 1),
        (2, timestamp_at(1_801), timestamp_at(1_801), 1),
    ]


@pytest.mark.parametrize("after_moves", [0, 1])
def test_sessions_recover_from_mid_batch_crash(spark, tmp_path, after_moves):
    job = ReportingSessions(spark, str(tmp_path / "table"))
    job.take_in(make_bronze_df(spark, [make_report(0)]), 0)
    with crash_during_rewrite(after_moves), pytest.raises(Crash):
        job.take_in(make_bronze_df(spark, [make_report(60)]), 1)
    job.take_in(make_bronze_df(spark, [make_report(60)]), 1)
    assert read_stored_rows(job, "session_start", "session_end", "n_rows") == [
        (timestamp_at(0), timestamp_at(60), 2)
    ]


@pytest.mark.parametrize(
    ("kind", "partition"),
    [(ReportingSessions, "end_date"), (HourlyTraffic, "report_date")],
)
def test_batch_with_outlier_timestamp_skips_unrelated_partitions(
    spark, tmp_path, kind, partition
):
    job = kind(spark, str(tmp_path / "table"))
    job.take_in(
        make_bronze_df(spark, [make_report(0), make_report(9 * DAY_SECONDS)]), 0
    )
    corrupt_files(str(tmp_path), f"table*/{partition}={day(0)}")
    job.take_in(
        make_bronze_df(
            spark,
            [make_report(-7_168 * DAY_SECONDS), make_report(9 * DAY_SECONDS + 60)],
        ),
        1,
    )
    assert job.table.read().filter(f"{partition} <> '{day(0)}'").count() == 2


def test_hourly_traffic_recomputes_only_hours_in_batch(spark, tmp_path):
    job = HourlyTraffic(spark, str(tmp_path / "table"))
    job.take_in(make_bronze_df(spark, [make_report(0), make_report(3_600)]), 0)
    job.table.overwrite(job.table.read().replace(1, 99, "n_reports"))
    job.take_in(make_bronze_df(spark, [make_report(3_601)]), 1)
    assert read_stored_rows(job, "hour_start", "n_reports") == [
        (timestamp_at(0), 99),
        (timestamp_at(3_600), 2),
    ]
