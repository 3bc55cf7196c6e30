"""Test that incrementally loaded tables match tables built from a single full load."""

from functools import partial

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows
from tests.failures import Crash, crash_during_rewrite, corrupt_files
from tests.made_up import (
    make_bronze_df,
    day,
    make_df,
    make_loads_df,
    timestamp_at,
    make_report,
)
from wakeline.concurrency import run_concurrently
from wakeline.dataset import Dataset
from wakeline.plans.corrections import CorrectedSilver
from wakeline.plans.incremental import CurrentVessels, FactLog, MergedSilver
from wakeline.plans.silver import to_silver
from wakeline.schemas import CORRECTIONS_SCHEMA


def load(spark, day_offset: int, *reports: dict):
    return make_loads_df(
        spark, [row | {"load_date": day(day_offset)} for row in reports]
    )


def make_correction(correction_id: int, kind: str, row: dict) -> dict:
    return row | {
        "correction_id": correction_id,
        "issued_at": timestamp_at(correction_id),
        "correction_kind": kind,
    }


def read_stored_rows(target, *columns: str) -> list:
    return sorted(target.table.read().select(*columns).collect())


@pytest.mark.parametrize("kind", [MergedSilver, FactLog, CurrentVessels])
def test_incremental_loads_match_full_load_after_crash_and_retry(
    spark, awkward_data, tmp_path, kind
):
    loads_df = Dataset(spark, awkward_data).loads()
    load_date = col("load_date")
    full = kind(spark, str(tmp_path / "at_once"))
    incremental = kind(spark, str(tmp_path / "in_steps"))
    full.start(loads_df)

    incremental.take_in(loads_df.filter(load_date <= day(1)))
    with crash_during_rewrite(), pytest.raises(Crash):
        incremental.take_in(loads_df.filter(load_date == day(2)))
    incremental.take_in(loads_df.filter(load_date == day(2)))
    incremental.take_in(loads_df.filter(load_date > day(2)))
    assert_same_rows(incremental.table.read(), full.table.read())


def test_upsert_keeps_latest_load_regardless_of_merge_order(spark, tmp_path):
    silver = MergedSilver(spark, str(tmp_path / "silver"))
    silver.start(
        load(
            spark,
            5,
            make_report(mmsi=1, latitude=None, sog=9.0),
            make_report(mmsi=2, sog=1.0),
        )
    )
    silver.take_in(
        load(spark, 4, make_report(mmsi=1, latitude=None, sog=1.0), make_report(mmsi=3))
    )
    silver.take_in(load(spark, 6, make_report(mmsi=2)))
    assert read_stored_rows(silver, "mmsi", "sog", "load_date") == [
        (1, 9.0, day(5)),
        (2, None, day(6)),
        (3, None, day(4)),
    ]


def test_late_report_gets_new_id_and_duplicate_is_skipped(spark, tmp_path):
    facts = FactLog(spark, str(tmp_path / "facts"))
    facts.start(
        load(
            spark,
            1,
            make_report(50, 1, None, sog=9.0),
            make_report(50, 1, 5.0, sog=8.0),
        )
    )
    initial_files = set(facts.table.read().inputFiles())
    facts.take_in(
        load(spark, 2, make_report(50, 1, None, sog=1.0), make_report(10, 2, sog=7.0))
    )
    assert read_stored_rows(facts, "movement_id", "mmsi", "sog") == [
        (1, 1, 8.0),
        (2, 1, 9.0),
        (3, 2, 7.0),
    ]
    assert initial_files < set(facts.table.read().inputFiles())


def test_ids_stay_contiguous_when_loads_arrive_out_of_order(spark, tmp_path):
    facts = FactLog(spark, str(tmp_path / "facts"))
    for day_offset in (5, 3, 6):
        facts.take_in(load(spark, day_offset, make_report(mmsi=day_offset)))
    assert read_stored_rows(facts, "movement_id", "mmsi") == [(1, 5), (2, 3), (3, 6)]


@pytest.mark.parametrize(
    ("kind", "unrelated"), [(MergedSilver, "report_date"), (FactLog, "*/report_date")]
)
def test_load_with_outlier_timestamp_prunes_unrelated_partitions(
    spark, tmp_path, kind, unrelated
):
    target = kind(spark, str(tmp_path / "table"))
    target.start(
        make_loads_df(
            spark, [make_report(day_offset * 86_400) for day_offset in (0, 1, 2)]
        )
    )
    corrupt_files(target.table.path, f"{unrelated}={day(1)}")
    target.take_in(
        load(
            spark,
            3,
            make_report(-7_168 * 86_400),
            make_report(3 * 86_400),
            make_report(2 * 86_400),
        )
    )
    assert target.table.read().filter(col("report_date") != day(1)).count() == 4


def test_each_attribute_keeps_latest_non_null_value(spark, tmp_path):
    vessels = CurrentVessels(spark, str(tmp_path / "vessels"))
    vessels.start(
        load(
            spark,
            1,
            make_report(10, name="OLD", length=10.0),
            make_report(30, name="NEW"),
            make_report(30, name="ANEW"),
        )
    )
    vessels.take_in(load(spark, 2, make_report(20, name="LATE", length=20.0)))
    assert read_stored_rows(vessels, "name", "length", "imo") == [("NEW", 20.0, None)]


def test_amendments_are_order_independent(spark, tmp_path):
    silver = CorrectedSilver(
        spark, str(tmp_path / "silver"), str(tmp_path / "unmatched")
    )
    reports = [
        make_report(mmsi=mmsi, draught=5.0, destination="HOME") for mmsi in (1, 2)
    ] + [make_report(90_000, 3)]
    silver.start(to_silver(make_bronze_df(spark, reports)))
    first_batch = [
        make_correction(1, "amend", make_report(mmsi=1, draught=6.0)),
        make_correction(4, "amend", make_report(mmsi=2, destination="AWAY")),
    ]
    second_batch = [
        make_correction(2, "amend", make_report(mmsi=1, destination="AWAY")),
        make_correction(3, "amend", make_report(mmsi=2, draught=6.0)),
    ]
    other_corrections = [
        make_correction(5, "retract", reports[2]),
        make_correction(6, "amend", make_report(mmsi=9)),
    ]
    other_corrections += [make_correction(7, "amend", make_report(timestamp="?"))]
    silver.apply(make_df(spark, first_batch, CORRECTIONS_SCHEMA))
    silver.apply(make_df(spark, second_batch + other_corrections, CORRECTIONS_SCHEMA))
    remaining_rows = read_stored_rows(
        silver, "mmsi", "draught", "destination", "correction_id"
    )
    assert remaining_rows == [(1, 5.0, "AWAY", 2), (2, 5.0, "AWAY", 4)]
    unmatched_df = silver.unmatched.read().select("correction_id", "timestamp")
    assert sorted(unmatched_df.collect()) == [(6, make_report()["timestamp"]), (7, "?")]


def test_corrections_are_unaffected_by_batching_replays_or_crashes(spark, tmp_path):
    corrections = [
        make_correction(1, "retract", make_report(mmsi=1, draught=9.0)),
        make_correction(2, "amend", make_report(mmsi=1, destination="AWAY")),
        make_correction(3, "amend", make_report(mmsi=2, draught=6.0)),
        make_correction(4, "retract", make_report(mmsi=2)),
        make_correction(5, "retract", make_report(mmsi=9)),
    ]

    def apply_batches(batch_spec: str, crash_after_moves: int | None = None) -> tuple:
        run_dir = tmp_path / f"{batch_spec}-{crash_after_moves}".replace(" ", "_")
        silver = CorrectedSilver(
            spark, str(run_dir / "silver"), str(run_dir / "unmatched")
        )
        silver.start(
            to_silver(
                make_bronze_df(
                    spark, [make_report(mmsi=mmsi, draught=5.0) for mmsi in (1, 2, 3)]
                )
            )
        )
        for correction_ids in batch_spec.split():
            batch_df = make_df(
                spark,
                [
                    corrections[int(correction_id) - 1]
                    for correction_id in correction_ids
                ],
                CORRECTIONS_SCHEMA,
            )
            if crash_after_moves is not None:
                with crash_during_rewrite(crash_after_moves), pytest.raises(Crash):
                    silver.apply(batch_df)
            silver.apply(batch_df)
        unmatched_rows = silver.unmatched.read().select("correction_id").collect()
        return (
            read_stored_rows(silver, "mmsi", "draught", "destination", "correction_id"),
            unmatched_rows,
        )

    batch_specs = ["12345 12345", "135 24", "245 13 4", "145 23 1"]
    results = run_concurrently(
        spark, [partial(apply_batches, batch_spec) for batch_spec in batch_specs]
    )
    expected = ([(1, 5.0, "AWAY", 2), (3, 5.0, None, None)], [(5,)])
    assert [*results, apply_batches("145 23", crash_after_moves=1)] == [expected] * 5
