"""Test that the models beat naive baselines on held-out vessels and handle edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.brute_force import great_circle_nm
from tests.comparison import assert_same_rows, run_sql_definition, to_pandas
from tests.made_up import make_bronze_df, make_df, make_port, make_report
from wakeline.dataset import Dataset
from wakeline.models import queries
from wakeline.models.anomalies import score_anomalies
from wakeline.models.arrival import predict_arrivals
from wakeline.models.behaviour import cluster_vessel_days
from wakeline.models.fishing import score_fishing
from wakeline.models.positions import predict_positions
from wakeline.models.ship_category import predict_categories
from wakeline.models.traffic import forecast_traffic
from wakeline.models.training import is_held_out
from wakeline.plans.silver import to_silver
from wakeline.ports.calls import find_port_calls
from wakeline.ports.voyages import find_voyages
from wakeline.schemas import PORTS_SCHEMA
from wakeline.tracks.fixes import to_fixes

# For each model: the SQL definition of its expected rows, and a predicate that every prediction must satisfy.
MODELS = {
    "ship_category_model": ("stated_categories", "predicted_category IS NOT NULL"),
    "fishing_activity_model": ("fishing_labels", "fishing_score BETWEEN 0 AND 1"),
    "arrival_time_model": ("remaining_times", "predicted_seconds BETWEEN 0 AND 1e9"),
    "position_forecast": (
        "forecast_targets",
        "abs(predicted_latitude) <= 90 AND abs(predicted_longitude) <= 180",
    ),
    "traffic_forecast": ("last_week_traffic", "forecast_vessels BETWEEN 0 AND 1e9"),
    "behaviour_clusters": ("speed_traits", "cluster_id BETWEEN 0 AND 5"),
    "track_anomaly_scores": (
        "measured_days",
        "anomaly_score BETWEEN 0 AND 99 AND unusual_share BETWEEN 0 AND 1",
    ),
}


@pytest.mark.parametrize("name", MODELS)
def test_model_returns_valid_prediction_for_every_row(spark, any_data, name):
    definition, is_valid = MODELS[name]
    predictions_df = getattr(queries, name)(spark, any_data)
    expected = run_sql_definition(definition, any_data)
    assert_same_rows(
        predictions_df.where(is_valid).select(expected.column_names), expected
    )


def test_category_model_beats_majority_class_baseline(spark, large_data):
    vessels = to_pandas(queries.ship_category_model(spark, large_data)).dropna(
        subset="known_category"
    )
    holdout = vessels[vessels.held_out]
    majority_class = vessels[~vessels.held_out].known_category.mode()[0]
    accuracy = (holdout.predicted_category == holdout.known_category).mean()
    assert accuracy >= (holdout.known_category == majority_class).mean() + 0.25


def test_holdout_labels_do_not_leak_into_category_model(spark, small_data):
    silver_df = Dataset(spark, small_data).silver()
    relabelled_df = silver_df.withColumn(
        "ship_type", when(is_held_out(), "52").otherwise(col("ship_type"))
    )
    assert_same_rows(
        *(
            predict_categories(df).drop("known_category")
            for df in (silver_df, relabelled_df.repartition(3))
        )
    )


def test_fishing_model_meets_minimum_auc(spark, large_data):
    holdout = to_pandas(
        queries.fishing_activity_model(spark, large_data).where(
            "held_out AND is_fishing IS NOT NULL"
        )
    )
    n_positive = holdout.is_fishing.sum()
    n_negative = (~holdout.is_fishing).sum()
    roc_auc = (
        holdout.fishing_score.rank()[holdout.is_fishing].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert roc_auc >= 0.7


def test_arrival_model_beats_median_baseline(spark, large_data):
    predictions = to_pandas(queries.arrival_time_model(spark, large_data))
    holdout = predictions[predictions.held_out]
    train_median = predictions[~predictions.held_out].remaining_seconds.median()
    error = (holdout.predicted_seconds - holdout.remaining_seconds).abs().median()
    assert error <= 0.5 * (holdout.remaining_seconds - train_median).abs().median()


def test_position_forecast_beats_last_known_position_baseline(spark, large_data):
    fixes = (
        run_sql_definition("fixes", large_data)
        .to_pandas()
        .set_index(["mmsi", "timestamp"])[["latitude", "longitude"]]
    )
    holdout = to_pandas(queries.position_forecast(spark, large_data).where("held_out"))
    start, target = (
        holdout.join(fixes, on=["mmsi", time_column])
        for time_column in ("timestamp", "target_time")
    )
    error = great_circle_nm(
        holdout.predicted_latitude,
        holdout.predicted_longitude,
        target.latitude,
        target.longitude,
    )
    assert (
        error.median()
        <= 0.25
        * great_circle_nm(
            start.latitude, start.longitude, target.latitude, target.longitude
        ).median()
    )


def test_traffic_forecast_beats_mean_baseline(spark, large_data):
    forecast = to_pandas(queries.traffic_forecast(spark, large_data))
    hourly_counts = run_sql_definition("hourly_vessels", large_data).to_pandas()
    train_means = (
        hourly_counts[hourly_counts.is_training]
        .groupby("ship_type_category")
        .n_vessels.mean()
    )
    error = (forecast.forecast_vessels - forecast.n_vessels).abs().mean()
    assert (
        error
        <= 0.85
        * (forecast.ship_type_category.map(train_means) - forecast.n_vessels)
        .abs()
        .mean()
    )


def test_forecast_week_does_not_leak_into_traffic_model(spark, small_data):
    dataset = Dataset(spark, small_data)
    silver_df = dataset.silver_with("ship_type")
    period = dataset.period()
    train_df = silver_df.where("timestamp < TIMESTAMP '2024-03-04 00:00:00Z'")
    assert_same_rows(
        *(
            forecast_traffic(df, period).drop("n_vessels")
            for df in (silver_df, train_df)
        )
    )


def test_clusters_are_compact_and_converged(spark, large_data):
    vessel_days = to_pandas(queries.behaviour_clusters(spark, large_data))
    features = vessel_days[["mean_sog", "stddev_sog", "still_share"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(vessel_days.cluster_id).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assignments = centroids.index.get_indexer(vessel_days.cluster_id)
    assert (
        squared_distances[np.arange(len(vessel_days)), assignments].sum()
        <= 0.3 * (scaled.to_numpy() ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.9


def make_single_voyage(spark, mmsi: int):
    """Return the silver and ports DataFrames for one fishing vessel's voyage between two ports."""
    steps = [
        (10.0, "Moored"),
        (10.0, None),
        (10.1, "Engaged in fishing"),
        (10.2, None),
        (10.2, None),
    ]
    reports = [
        make_report(
            1_000 * step,
            mmsi,
            latitude,
            ship_type="30",
            sog=21.6,
            cog=0.0,
            navigational_status=status,
        )
        for step, (latitude, status) in enumerate(steps)
    ]
    return to_silver(make_bronze_df(spark, reports)), make_df(
        spark, [make_port(1, 10.0, 20.0), make_port(2, 10.2, 20.0)], PORTS_SCHEMA
    )


def test_models_train_on_single_example(spark):
    silver_df, ports_df = make_single_voyage(spark, mmsi=1)
    assert predict_categories(silver_df).first().predicted_category == "Fishing"
    assert score_fishing(silver_df).where("fishing_score BETWEEN 0 AND 1").count() == 5
    arrival = predict_arrivals(
        silver_df, find_voyages(find_port_calls(silver_df, ports_df)), ports_df
    ).first()
    assert arrival.predicted_seconds == pytest.approx(1_000)


def test_models_fall_back_without_training_data(spark):
    silver_df, ports_df = make_single_voyage(spark, mmsi=5)
    assert predict_categories(silver_df).first()[1:] == ("Fishing", True, "Other")
    assert {row.fishing_score for row in score_fishing(silver_df).collect()} == {0.5}
    assert (
        predict_arrivals(
            silver_df, find_voyages(find_port_calls(silver_df, ports_df)), ports_df
        )
        .first()
        .predicted_seconds
        == 0
    )
    assert predict_positions(silver_df).orderBy(
        "timestamp"
    ).first().predicted_latitude == pytest.approx(10.1, abs=1e-3)
    assert cluster_vessel_days(silver_df, min_fixes=5).first().cluster_id == 0


def test_wrong_way_vessel_is_anomalous_despite_high_report_volume(spark):
    rng = random.Random(5)

    def make_track(mmsi, course, n_reports):
        return [
            make_report(
                step,
                mmsi,
                10.01 + step / 1e5,
                ship_type="70",
                sog=rng.uniform(10, 13),
                cog=course,
            )
            for step in range(n_reports)
        ]

    reports = [
        row for mmsi in range(1, 21) for row in make_track(mmsi, 10.0, 10)
    ] + make_track(99, 190.0, 1_000)
    fixes_df = to_fixes(make_bronze_df(spark, reports), ["sog", "cog", "ship_type"])
    scores = {
        row.mmsi: row.anomaly_score for row in score_anomalies(fixes_df).collect()
    }
    assert scores.pop(99) > 5
    assert max(scores.values()) < 0.5
