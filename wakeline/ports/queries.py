"""Entry points for running port analyses on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.dataset import Dataset
from wakeline.ports.calls import (
    match_declared_etas,
    find_port_calls,
    filter_outside_ports,
    compute_peak_occupancy,
    compute_waiting_times,
)
from wakeline.ports.destinations import match_destinations
from wakeline.ports.routes import extract_lanes, compute_route_distances
from wakeline.ports.voyages import (
    find_voyages,
    build_origin_destination_matrix,
    compute_voyage_metrics,
    rank_ports,
)
from wakeline.storage.scratch import materialize
from wakeline.tracks.movement import detect_stops


def port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all port calls with their arrival and departure times."""
    dataset = Dataset(spark, data_dir)
    return find_port_calls(dataset.fixes(), dataset.ports())


def port_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all port-to-port voyages with their distance sailed and maximum draught."""
    dataset = Dataset(spark, data_dir)
    fixes = materialize(dataset.fixes("draught"))
    return compute_voyage_metrics(
        find_voyages(find_port_calls(fixes, dataset.ports())), fixes
    )


def port_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voyage counts and median transit times per origin-destination pair."""
    return build_origin_destination_matrix(find_voyages(port_calls(spark, data_dir)))


def port_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each port's PageRank in the voyage network."""
    return rank_ports(find_voyages(port_calls(spark, data_dir)))


def port_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of vessels present at once, per port and day."""
    return compute_peak_occupancy(
        port_calls(spark, data_dir), Dataset(spark, data_dir).period()
    )


def port_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of arrivals that waited offshore and their wait times, per port and day."""
    dataset = Dataset(spark, data_dir)
    fixes = materialize(dataset.fixes("sog"))
    return compute_waiting_times(
        find_port_calls(fixes, dataset.ports()),
        filter_outside_ports(detect_stops(fixes), dataset.ports()),
    )


def eta_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared ETAs with actual arrival times."""
    dataset = Dataset(spark, data_dir)
    fixes = materialize(dataset.fixes("eta_ts"))
    return match_declared_etas(find_port_calls(fixes, dataset.ports()), fixes)


def destination_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match free-text destinations to ports, allowing for typos."""
    dataset = Dataset(spark, data_dir)
    return match_destinations(dataset.silver_with("destination"), dataset.ports())


def sea_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest distances between ports along observed vessel routes."""
    dataset = Dataset(spark, data_dir)
    return compute_route_distances(dataset.fixes(), dataset.ports())


def shipping_lane_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre lines and widths of shipping lanes between ports."""
    dataset = Dataset(spark, data_dir)
    fixes = materialize(dataset.fixes())
    return extract_lanes(
        fixes, find_voyages(find_port_calls(fixes, dataset.ports())), dataset.ports()
    )
