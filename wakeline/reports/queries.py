"""Entry points that run the traffic reports on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.dataset import Dataset
from wakeline.plans import dimensions, gold
from wakeline.plans.fact import with_dimension_keys
from wakeline.reports import breakdowns, daily, maps, senders
from wakeline.storage.scratch import materialize, create_scratch_folder
from wakeline.storage.table import Table


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report count, vessel count and maximum speed per day and ship category from the gold model.

    The model is read from `data_dir/gold` if the keyed fact table exists there, otherwise built from the reports.
    """
    fact = gold.get_keyed_fact_table(spark, f"{data_dir}/gold")
    gold_tables = gold.get_gold_tables(spark, f"{data_dir}/gold")
    if fact.exists():
        tables = (
            fact,
            gold_tables["dim_time"],
            gold_tables["dim_ship_type"],
            gold_tables["dim_ship_type_category"],
        )
        return daily.traffic_by_category(*(table.read_checked() for table in tables))
    reports = Dataset(spark, data_dir).silver_with("sog", "imo", "name", "ship_type")
    silver = materialize(reports.drop("latitude", "longitude"))
    return daily.traffic_by_category(
        with_dimension_keys(silver),
        dimensions.dim_time(silver),
        dimensions.dim_ship_type(silver),
        dimensions.dim_ship_type_category(silver),
    )


def daily_traffic_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's cumulative totals as of every load that changed them."""
    return daily.compute_restatements(Dataset(spark, data_dir).loads())


def traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active vessels per day and category, with a moving average and week-over-week change."""
    dataset = Dataset(spark, data_dir)
    return daily.compute_vessel_trend(
        dataset.silver_with("ship_type"), dataset.period()
    )


def vessel_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for vessel cohorts defined by first-seen date."""
    dataset = Dataset(spark, data_dir)
    return daily.compute_retention_cohorts(dataset.bronze(), dataset.period())


def flag_tonnage_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic and tonnage by flag."""
    dataset = Dataset(spark, data_dir)
    return daily.traffic_by_flag(dataset.silver_with("imo"), dataset.register())


def ship_category_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much traffic is reclassified from `Other` when ship types are also matched by text label."""
    return breakdowns.compare_label_categories(
        Dataset(spark, data_dir).silver_with("ship_type")
    )


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals for every grouping set of day, category and transmitter class."""
    return breakdowns.cube(
        Dataset(spark, data_dir).silver_with("type_of_mobile", "sog", "ship_type")
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vessel-hours by weekday and hour."""
    return breakdowns.compute_weekday_hour_profile(
        Dataset(spark, data_dir).silver_with("ship_type")
    )


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten declared destinations per week and category."""
    return breakdowns.rank_destinations(
        Dataset(spark, data_dir).silver_with("ship_type", "destination")
    )


def speed_by_size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact speed statistics by category and length class."""
    silver = Dataset(spark, data_dir).silver_with("sog", "ship_type", "length")
    return breakdowns.compute_speed_stats_by_size(
        materialize(silver.select("mmsi", "sog", "ship_type", "length"))
    )


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic density maps at three zoom levels."""
    return maps.compute_traffic_density(Dataset(spark, data_dir).silver_with("sog"))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed percentiles per grid cell."""
    return maps.compute_speed_percentiles(Dataset(spark, data_dir).silver_with("sog"))


def approx_rolling_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches per sea area, then estimate rolling seven-day distinct vessels from the sketches alone."""
    path = f"{create_scratch_folder(spark, 'areas')}/summaries"
    summaries = Table(
        spark, path, senders.AREA_SUMMARY_SCHEMA, partition_by="report_date"
    )
    summaries.overwrite(senders.summarize_areas(Dataset(spark, data_dir).bronze()))
    return senders.estimate_rolling_vessels(summaries.read())


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the high-volume transmitters (heavy hitters) in each load."""
    return senders.find_heavy_hitters(Dataset(spark, data_dir).reports())
