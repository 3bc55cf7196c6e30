"""Test that vessels sharing an MMSI are split into separate tracks."""

import math

import pandas as pd
import pytest
from pyspark.sql.functions import count_distinct, lit

from tests.comparison import assert_same_rows, to_pandas
from tests.made_up import make_bronze_df, make_report
from wakeline.dataset import Dataset
from wakeline.fleet.queries import shared_mmsi_split
from wakeline.fleet.shared_numbers import split_shared_mmsis
from wakeline.functions.measures import has_position
from wakeline.plans.silver import to_silver
from wakeline.schemas import REPORT_KEY


def cluster_purity(df: pd.DataFrame, cluster_col: str, label_col: str) -> float:
    """Return the fraction of rows that have their cluster's most common label."""
    return df.groupby([cluster_col, label_col]).size().groupby(
        cluster_col
    ).max().sum() / len(df)


@pytest.mark.parametrize("dataset", ["awkward_data", "empty_data"])
def test_each_report_with_position_is_assigned_to_one_track(spark, request, dataset):
    data = Dataset(spark, request.getfixturevalue(dataset))
    tracks = shared_mmsi_split(spark, data.folder).where("track_id IS NOT NULL")
    assert_same_rows(
        tracks.select(*REPORT_KEY), data.silver_with().where(has_position())
    )


def test_splits_vessels_by_identity_with_motion_fallback(spark):
    def make_vessel_reports(
        label: str,
        mmsi: int,
        latitude: float,
        longitude: float,
        course: float,
        callsigns: list,
    ) -> list[dict]:
        lat_step = math.cos(math.radians(course)) / 100
        lon_step = math.sin(math.radians(course)) / 100
        return [
            make_report(
                300 * step + ord(label),
                mmsi,
                latitude + lat_step * step,
                longitude + lon_step * step,
                sog=7.2,
                cog=course,
            )
            | {"callsign": callsigns[step % len(callsigns)], "destination": label}
            for step in range(20)
        ]

    reports = [
        *make_vessel_reports("a", 8, 0.0, 0.0, 90.0, [None, "QA", "qa@@"]),
        *make_vessel_reports("b", 8, -0.1, 0.107, 0.0, [None]),
        *make_vessel_reports("c", 8, 1.0, 50.0, 90.0, ["DEFAULT"]),
        *make_vessel_reports("d", 8, 1.0, 60.0, 90.0, ["DEFAULT"]),
        *make_vessel_reports("e", 1, 0.0, 0.0, 90.0, ["QE", "QF"]),
        *(
            make_report(
                days * 86_400, 8, float(days), name="NO CALLSIGN", destination="f"
            )
            for days in (1, 2, 3)
        ),
    ]
    silver_df = to_silver(make_bronze_df(spark, reports))
    tracks = to_pandas(split_shared_mmsis(silver_df).join(silver_df, list(REPORT_KEY)))
    assert (
        cluster_purity(tracks, "track_id", "destination")
        == cluster_purity(tracks, "destination", "track_id")
        == 1
    )
    assert set(tracks.query("destination == 'a'").evidence) == {"identity", "motion"}
    assert set(tracks.query("destination == 'e'").evidence) == {"mmsi"}


def test_splits_vessels_by_motion_when_name_and_callsign_are_null(spark, large_data):
    silver_df = Dataset(spark, large_data).silver_with("sog", "cog", "callsign", "name")
    masked_df = silver_df.withColumns(
        dict.fromkeys(("callsign", "name"), lit(None).cast("string"))
    )
    tracks = (
        split_shared_mmsis(masked_df)
        .where("evidence = 'motion'")
        .join(silver_df, list(REPORT_KEY))
    )
    tracks = to_pandas(tracks.dropna(subset="callsign"))
    assert cluster_purity(tracks, "track_id", "callsign") >= 0.95
    assert tracks.groupby("track_id").track_id.transform("size").median() >= 30


def test_splits_rarely_reporting_vessel_but_not_position_spikes(spark):
    def make_reports(mmsi: int, outlier_longitude_fn) -> list[dict]:
        longitudes = (
            outlier_longitude_fn(step) if step % 10 == 5 else 0.0 for step in range(60)
        )
        return [
            make_report(60 * step, mmsi, 0.0, longitude, sog=0.0)
            for step, longitude in enumerate(longitudes)
        ]

    silver_df = to_silver(
        make_bronze_df(
            spark,
            make_reports(1, lambda step: step / 5) + make_reports(2, lambda step: 3.0),
        )
    )
    track_counts_df = (
        split_shared_mmsis(silver_df).groupBy("mmsi").agg(count_distinct("track_id"))
    )
    assert dict(track_counts_df.collect()) == {1: 1, 2: 2}


def test_shared_mmsi_has_about_one_track_per_callsign(spark, large_data):
    tracks = shared_mmsi_split(spark, large_data).where("evidence <> 'mmsi'")
    tracks = to_pandas(
        tracks.join(
            Dataset(spark, large_data).silver_with("callsign"), list(REPORT_KEY)
        )
    )
    counts = tracks.groupby("mmsi")[["track_id", "callsign"]].nunique()
    assert counts.eval("callsign > 1 and callsign <= track_id <= 1.1 * callsign").all()
