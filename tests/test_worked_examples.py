"""Test queries on small datasets with hand-computed results or synthetic ground truth."""

import random

import pytest

from tests.made_up import (
    make_archive_rows,
    csv_line,
    day,
    make_port,
    make_report,
    write_dataset,
    make_zone,
)
from wakeline.ports.queries import port_waiting_times
from wakeline.quality.queries import network_coverage
from wakeline.reports.queries import daily_traffic
from wakeline.tracks.queries import protected_zone_fishing

HOUR_SECONDS = 3_600


def make_stationary_reports(
    mmsi: int, longitude: float, first_hour: float, last_hour: float
) -> list[dict]:
    """Build reports at ten-minute intervals for a stationary vessel on the equator."""
    seconds = range(
        int(first_hour * HOUR_SECONDS), int(last_hour * HOUR_SECONDS) + 1, 600
    )
    return [make_report(second, mmsi, 0.0, longitude, sog=0.0) for second in seconds]


def test_daily_traffic_deduplicates_reports_and_counts_renamed_vessel_twice(
    spark, tmp_path
):
    cargo_reports = [
        make_report(0, 1, name="A", ship_type="70", sog=3.0),
        make_report(9, 1, name="B", ship_type=" 79", sog=102.3),
    ]
    reports = [
        *cargo_reports,
        cargo_reports[0],
        make_report(5, 2),
        make_report(24 * HOUR_SECONDS, 2, ship_type="52", sog=1.0),
        make_report(mmsi=None),
    ]
    assert sorted(
        daily_traffic(spark, write_dataset(tmp_path, ais_reports=reports)).collect()
    ) == [
        (str(day(0)), "Cargo", 2, 2, 102.3),
        (str(day(0)), "Other", 1, 1, None),
        (str(day(1)), "Tug", 1, 1, 1.0),
    ]


def test_coverage_estimates_known_reception_rate_and_is_null_without_evidence(
    spark, tmp_path
):
    rng = random.Random(1)
    all_reports = [make_report(0, mmsi, 0.1, 0.1) for mmsi in range(4_000)]
    main_feed, secondary_feed = (
        [row for row in all_reports if rng.random() < rate] for rate in (0.6, 0.3)
    )
    main_feed += [
        make_report(0, mmsi, latitude, 0.1)
        for mmsi in range(50)
        for latitude in (1.1, 2.1)
    ]
    secondary_feed += [make_report(0, mmsi, 2.1, 0.1) for mmsi in range(49, 99)]
    data_dir = write_dataset(
        tmp_path,
        ais_reports=main_feed,
        ais_csv_lines=make_archive_rows("a.csv", list(map(csv_line, secondary_feed))),
    )
    sampled_cell, main_only_cell, low_overlap_cell = sorted(
        network_coverage(spark, data_dir).collect()
    )
    assert (sampled_cell.main_coverage, sampled_cell.est_vessel_hours) == pytest.approx(
        (0.6, 4_000), rel=0.04
    )
    assert 0.55 < sampled_cell.coverage_low < 0.6 < sampled_cell.coverage_high < 0.65
    assert main_only_cell.main_coverage is low_overlap_cell.main_coverage is None
    assert (main_only_cell.coverage_low, main_only_cell.coverage_high) == pytest.approx(
        (0, 1)
    )
    assert low_overlap_cell.coverage_high < 0.11


def test_port_waiting_times_sums_waits_shortly_before_port_call(spark, tmp_path):
    moving_report = make_report(HOUR_SECONDS + 600, 1, 0.0, 0.15, sog=9.0)
    two_waits = [
        *make_stationary_reports(1, 0.2, 0, 1),
        moving_report,
        *make_stationary_reports(1, 0.1, 2, 4),
        *make_stationary_reports(1, 0.0, 5, 6),
    ]
    one_wait = [
        *make_stationary_reports(2, 0.2, 0, 1),
        *make_stationary_reports(2, 0.0, 7, 8),
    ]
    expired_wait = [
        *make_stationary_reports(3, 0.2, 0, 1),
        *make_stationary_reports(3, 0.0, 7.5, 9),
    ]
    data_dir = write_dataset(
        tmp_path,
        ais_reports=two_waits + one_wait + expired_wait,
        ports=[make_port(7, 0.0, 0.0)],
    )
    assert port_waiting_times(spark, data_dir).collect() == [
        (7, day(0), 3, 2, 2 * HOUR_SECONDS, 3 * HOUR_SECONDS)
    ]


def test_fishing_effort_requires_fishing_speed_inside_protected_zone(spark, tmp_path):
    def make_vessel_reports(mmsi: int, ship_type: str) -> list[dict]:
        track_points = [
            (0, 0.0, 3.0, "Engaged in fishing"),
            (600, 0.0, 3.0, None),
            (900, 0.0, 12.0, None),
        ]
        track_points += [
            (1_200, 5.0, 3.0, None),
            (1_500, 0.0, 3.0, None),
            (9_000, 0.0, 3.0, None),
        ]
        return [
            make_report(
                second,
                mmsi,
                0.0,
                longitude,
                sog=sog,
                navigational_status=status,
                ship_type=ship_type,
            )
            for second, longitude, sog, status in track_points
        ]

    square = [(-1.0, -1.0), (-1.0, 1.0), (1.0, 1.0), (1.0, -1.0)]
    zones = [make_zone(1, square), make_zone(2, square) | {"zone_kind": "anchorage"}]
    data_dir = write_dataset(
        tmp_path,
        ais_reports=make_vessel_reports(5, "30") + make_vessel_reports(6, "70"),
        sea_zones=zones,
    )
    assert protected_zone_fishing(spark, data_dir).collect() == [
        (1, 5, day(0), 900, 600)
    ]
