"""Live traffic views: hourly aggregates, latest vessel positions and speeding alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from wakeline.functions.measures import has_position, is_valid
from wakeline.functions.ship_types import ship_category
from wakeline.functions.times import HOUR_SECONDS, hour_start, time_slot
from wakeline.operators.dedup import deduplicate_by_key, deduplicate_unseen
from wakeline.operators.spatial import PolygonIndex
from wakeline.plans.silver import filter_identified_reports, with_report_date
from wakeline.schemas import (
    DATE,
    DOUBLE,
    LONG,
    REPORT_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from wakeline.storage.scratch import materialized
from wakeline.storage.table import DEFAULT_FORMAT, Table, get_partition_values
from wakeline.streaming.job import StreamingJob

_COUNTED_KEY = build_schema(
    timestamp=TIMESTAMP,
    mmsi=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    ship_type_category=STRING,
)

# Storing the hour as a column lets scans use file statistics to skip batches from other hours.
_COUNTED_REPORTS = build_schema(_COUNTED_KEY, hour=LONG, report_date=DATE)


class HourlyTraffic(StreamingJob):
    """Counts distinct reports and vessels per hour and category, updating the counts as late reports arrive.

    Exact distinct counts are not additive, so previously seen keys are stored in a state table,
    `<path>_reports`, from which the hours affected by each batch are recomputed.
    """

    schema = build_schema(
        hour_start=TIMESTAMP,
        ship_type_category=STRING,
        n_reports=LONG,
        n_vessels=LONG,
        report_date=DATE,
    )

    def __init__(
        self, spark: SparkSession, path: str, table_format: str = DEFAULT_FORMAT
    ):
        super().__init__(spark, path, table_format)
        self._counted = Table(
            spark,
            f"{path.rstrip('/')}_reports",
            _COUNTED_REPORTS,
            table_format,
            "report_date",
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        derived_cols = {
            "ship_type_category": ship_category(),
            "hour": time_slot("timestamp", HOUR_SECONDS),
        }
        reports_df = (
            with_report_date(filter_identified_reports(batch_df))
            .withColumns(derived_cols)
            .select(_COUNTED_REPORTS.names)
        )
        with materialized(reports_df) as reports_df:
            dates = get_partition_values(reports_df, "report_date")
            hours = list(map(int, get_partition_values(reports_df, "hour")))

            def read_seen_reports() -> DataFrame:
                return self._counted.read_for_update(dates).filter(
                    col("hour").isin(hours)
                )

            self._counted.append(
                deduplicate_unseen(
                    reports_df, read_seen_reports(), _COUNTED_KEY.names, order=()
                )
            )
        recomputed_df = (
            read_seen_reports()
            .groupBy(
                "report_date",
                hour_start("timestamp").alias("hour_start"),
                "ship_type_category",
            )
            .agg(
                count("*").alias("n_reports"), count_distinct("mmsi").alias("n_vessels")
            )
        )
        unchanged_df = self.table.read_for_update(dates).filter(
            ~time_slot("hour_start", HOUR_SECONDS).isin(hours)
        )
        self.table.rewrite(unchanged_df.unionByName(recomputed_df), dates)


class LatestPositions(StreamingJob):
    """Upserts each vessel's latest known position. A late report never replaces a newer one."""

    schema = build_schema(
        mmsi=LONG,
        timestamp=TIMESTAMP,
        latitude=DOUBLE,
        longitude=DOUBLE,
        sog=DOUBLE,
        cog=DOUBLE,
    )
    partition_by = None

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(
            filter_identified_reports(batch_df)
            .filter(has_position())
            .select(self.schema.names),
            self._latest,
        )

    @staticmethod
    def _latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        order_by = [desc("timestamp"), "latitude", "longitude", "sog", "cog"]
        return deduplicate_by_key(
            existing_df.unionByName(updates_df), ["mmsi"], order_by
        )


class SpeedingAlerts(StreamingJob):
    """Maintains one alert per vessel, zone and hour in which the vessel exceeded the zone's speed limit."""

    schema = build_schema(
        zone_id=LONG,
        mmsi=LONG,
        hour_start=TIMESTAMP,
        first_time=TIMESTAMP,
        max_sog=DOUBLE,
        report_date=DATE,
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        zones: DataFrame,
        table_format: str = DEFAULT_FORMAT,
    ):
        super().__init__(spark, path, table_format)
        speed_zones_df = zones.filter("speed_limit_kn IS NOT NULL").select(
            "zone_id", "speed_limit_kn", "corners"
        )
        self._zones = PolygonIndex(speed_zones_df, "zone_id")

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        reports_df = (
            filter_identified_reports(batch_df)
            .filter(has_position() & is_valid("sog"))
            .select(*REPORT_KEY, "sog")
        )
        violations_df = with_report_date(
            self._zones.enclosing(reports_df).filter("speed_limit_kn < sog")
        ).withColumns(
            {
                "hour_start": hour_start("timestamp"),
                "first_time": col("timestamp"),
                "max_sog": col("sog"),
            }
        )
        with materialized(self._one_per_hour(violations_df)) as alerts_df:
            self.table.merge(
                alerts_df,
                lambda existing_df, updates_df: self._one_per_hour(
                    existing_df.unionByName(updates_df)
                ),
            )

    @staticmethod
    def _one_per_hour(alerts_df: DataFrame) -> DataFrame:
        return alerts_df.groupBy("report_date", "zone_id", "mmsi", "hour_start").agg(
            F.min("first_time").alias("first_time"), F.max("max_sog").alias("max_sog")
        )
