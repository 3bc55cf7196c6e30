"""Entry points for running data quality audits on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.dataset import Dataset
from wakeline.plans import dimensions
from wakeline.plans.fact import with_dimension_keys
from wakeline.quality import audits, loads
from wakeline.quality.quarantine import quarantine_lines
from wakeline.schemas import VESSEL_ATTRIBUTE_COLUMNS
from wakeline.storage.scratch import materialize, create_scratch_folder


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archived lines into accepted and quarantine tables and return the quarantined rows."""
    scratch_dir = create_scratch_folder(spark, "quarantine")
    lines = Dataset(spark, data_dir).csv_lines()
    _, quarantined = quarantine_lines(
        lines, f"{scratch_dir}/accepted", f"{scratch_dir}/quarantined"
    )
    return quarantined.read()


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each load's raw row count by processing outcome."""
    return loads.reconcile_loads(Dataset(spark, data_dir).loads())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and value range of every feed column in each load."""
    return loads.profile_columns(Dataset(spark, data_dir).reports())


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate reports with conflicting values."""
    return loads.find_conflicting_duplicates(Dataset(spark, data_dir).bronze())


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed-wide reporting gaps."""
    dataset = Dataset(spark, data_dir)
    return loads.find_outages(dataset.bronze(), dataset.period())


def network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the main network's coverage per grid cell from its overlap with the second network."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_coverage(dataset.bronze(), dataset.second_bronze())


def value_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unavailable and invalid measurements in silver per day."""
    return audits.audit_value_ranges(
        Dataset(spark, data_dir).silver_with("sog", "cog", "heading", "draught")
    )


def imo_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IMO numbers that are unreliable as vessel join keys."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_hull_numbers(dataset.silver_with("imo"), dataset.register())


def gold_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, orphan rows and duplicate parent keys for each foreign key in the gold model."""
    silver = materialize(
        Dataset(spark, data_dir).silver_with("ship_type", *VESSEL_ATTRIBUTE_COLUMNS)
    )
    fact = with_dimension_keys(silver)
    vessels = dimensions.dim_vessel(silver)
    ship_types = dimensions.dim_ship_type(silver)
    return audits.audit_foreign_keys(
        {
            "vessel_id": (fact, vessels),
            "imo": (fact, vessels),
            "ship_type_id": (fact, ship_types),
            "date_id": (fact, dimensions.dim_time(silver)),
            "ship_type_category_id": (
                ship_types,
                dimensions.dim_ship_type_category(silver),
            ),
        }
    )
