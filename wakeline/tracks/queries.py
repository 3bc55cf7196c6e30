"""Query entry points that run the track analyses on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.dataset import Dataset
from wakeline.operators.spatial import with_nearest_site
from wakeline.tracks import faults, geofences, movement
from wakeline.tracks.encounters import find_encounters
from wakeline.tracks.fixes import FIX_COLUMNS, with_legs
from wakeline.tracks.simplify import simplify


def track_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fix with the elapsed time, distance and implied speed since the previous fix."""
    return with_legs(Dataset(spark, data_dir).fixes()).select(
        *FIX_COLUMNS, "leg_seconds", "leg_nm", "leg_knots"
    )


def vessel_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance sailed and time tracked per vessel and day."""
    return movement.compute_daily_distance(Dataset(spark, data_dir).fixes())


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to a shared ten-minute time grid."""
    return movement.resample(Dataset(spark, data_dir).fixes())


def stop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vessel stops with their location, time range and distance to the nearest port."""
    dataset = Dataset(spark, data_dir)
    return with_nearest_site(
        movement.detect_stops(dataset.fixes("sog")),
        dataset.ports(),
        "port_id",
        "port_nm",
    )


def status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent in each navigational status per vessel and day."""
    return movement.compute_time_in_status(
        Dataset(spark, data_dir).fixes("navigational_status")
    )


def draught_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect loading and unloading events from changes in reported draught."""
    return movement.detect_cargo_operations(Dataset(spark, data_dir).fixes("draught"))


def signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find signal gaps for vessels under way and check whether other vessels in the area still had coverage."""
    return faults.find_signal_gaps_under_way(Dataset(spark, data_dir).fixes("sog"))


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated position outliers that are impossibly far from a vessel's track."""
    return faults.find_position_spikes(Dataset(spark, data_dir).fixes())


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close encounters between pairs of moving vessels, per day."""
    return find_encounters(Dataset(spark, data_dir).fixes("sog"))


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vessel visit to a sea zone."""
    dataset = Dataset(spark, data_dir)
    return geofences.find_zone_visits(dataset.fixes(), dataset.zones())


def protected_zone_fishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time fishing vessels spent at fishing speed inside protected zones, per day."""
    dataset = Dataset(spark, data_dir)
    protected_zones = dataset.zones().filter("zone_kind = 'protected'")
    return geofences.compute_fishing_effort(
        dataset.fixes("navigational_status", "sog", "ship_type"), protected_zones
    )


def passage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crossings of each counting line per day and direction."""
    dataset = Dataset(spark, data_dir)
    return geofences.count_line_crossings(dataset.fixes(), dataset.passages())


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track to within 0.05 nautical miles of its reported positions."""
    return simplify(Dataset(spark, data_dir).fixes())
