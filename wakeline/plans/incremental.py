"""Tables that are updated incrementally from daily loads.

A load is a DataFrame of bronze rows with their `load_date`. Ingesting a load is idempotent,
so an interrupted job can safely be rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, when

from wakeline.operators.dedup import deduplicate_by_key, deduplicate_unseen
from wakeline.operators.joins import broadcast_if_small, join_null_safe
from wakeline.operators.ranking import number_rows
from wakeline.plans.silver import (
    get_tiebreak_columns,
    filter_identified_reports,
    to_silver,
    with_report_date,
)
from wakeline.schemas import (
    DATE,
    FACT_SCHEMA,
    FEED_SCHEMA,
    LONG,
    REPORT_KEY,
    SILVER_SCHEMA,
    TIMESTAMP,
    VESSEL_ATTRIBUTE_COLUMNS,
    build_schema,
)
from wakeline.storage.files import Location
from wakeline.storage.scratch import materialized
from wakeline.storage.table import (
    DEFAULT_FORMAT,
    Table,
    keep_layout,
    get_partition_values,
)

LOADED_SILVER_SCHEMA = build_schema(SILVER_SCHEMA, load_date=DATE, report_date=DATE)
FACT_LOG_SCHEMA = build_schema(FACT_SCHEMA, mmsi=LONG, report_date=DATE, load_date=DATE)
CURRENT_VESSELS_SCHEMA = build_schema(
    mmsi=LONG,
    **{name: FEED_SCHEMA[name].dataType for name in VESSEL_ATTRIBUTE_COLUMNS},
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    **{f"{name}_as_of": TIMESTAMP for name in VESSEL_ATTRIBUTE_COLUMNS},
)


def _get_report_dates(load: DataFrame) -> list[str]:
    return get_partition_values(
        with_report_date(filter_identified_reports(load)), "report_date"
    )


class MergedSilver:
    """Silver table partitioned by report date, in which a redelivered report replaces the existing row."""

    def __init__(
        self, spark: SparkSession, path: str, table_format: str = DEFAULT_FORMAT
    ):
        self.table = Table(
            spark, path, LOADED_SILVER_SCHEMA, table_format, partition_by="report_date"
        )

    def start(self, loads: DataFrame) -> None:
        """Rebuild the table from any number of loads."""
        self.table.overwrite(self._cleaned(loads))

    def take_in(self, load: DataFrame) -> None:
        """Upsert a load, rewriting only the affected date partitions. Loads may arrive out of order.

        If the load's keys are small enough to broadcast, unchanged rows are rewritten without a shuffle.
        """
        with materialized(self._cleaned(load)) as changes:
            dates = get_partition_values(changes, "report_date")
            existing = self.table.read_for_update(dates)
            keys = broadcast_if_small(changes.select(*REPORT_KEY))
            unchanged, matched = (
                join_null_safe(existing, keys, REPORT_KEY, how)
                for how in ("anti", "semi")
            )
            latest = self._latest(matched, changes).hint("rebalance", "report_date")
            self.table.rewrite(unchanged.unionByName(latest), dates, keep_layout)

    @staticmethod
    def _cleaned(loads: DataFrame) -> DataFrame:
        return with_report_date(to_silver(loads, prefer=[desc("load_date")]))

    @staticmethod
    def _latest(existing: DataFrame, changes: DataFrame) -> DataFrame:
        combined = existing.withColumn("_is_new", lit(False)).unionByName(
            changes.withColumn("_is_new", lit(True))
        )
        return deduplicate_by_key(
            combined, REPORT_KEY, [desc("load_date"), desc("_is_new")]
        ).drop("_is_new")


class FactLog:
    """Append-only movement fact table, with consecutive ids assigned by load and report key.

    It is partitioned by load date and then report date, so deduplicating a load scans only its report dates.
    """

    _EARLIEST_COPY = ("load_date", *get_tiebreak_columns(FACT_SCHEMA.names))

    def __init__(
        self, spark: SparkSession, path: str, table_format: str = DEFAULT_FORMAT
    ):
        self.table = Table(
            spark,
            path,
            FACT_LOG_SCHEMA,
            table_format,
            "load_date",
            subpartition_by="report_date",
        )
        # Marker files for out-of-order loads, whose partitions may contain the highest id.
        self._late_loads = Location(spark, path).beside(".late")

    def start(self, loads: DataFrame) -> None:
        """Rebuild the table from any number of loads, with ids starting at 1."""
        deduplicated = deduplicate_by_key(
            filter_identified_reports(loads), REPORT_KEY, self._EARLIEST_COPY
        )
        self.table.overwrite(self._numbered(deduplicated, after=0), keep_layout)

    def take_in(self, load: DataFrame) -> None:
        """Append the reports not already in the table, with ids continuing from the current maximum.

        The write uses the atomic `Table.rewrite`, because a partial append would leave gaps
        in the ids. Files from other loads are not modified.
        """
        existing = self.table.read_subpartitions_for_update(_get_report_dates(load))
        new_reports = deduplicate_unseen(
            filter_identified_reports(load), existing, REPORT_KEY, self._EARLIEST_COPY
        )
        latest_partition = self.table.partitions()[-1:]
        late_partitions = self._late_loads.names()
        (max_id,) = (
            self.table.read_partitions({*latest_partition, *late_partitions})
            .agg(F.max("movement_id"))
            .first()
        )
        new_facts = self._numbered(new_reports, after=max_id or 0)
        if load_dates := get_partition_values(new_facts, "load_date"):
            for load_date in set(load_dates).difference(late_partitions):
                if latest_partition and load_date < latest_partition[0]:
                    (self._late_loads / load_date).create()
            self.table.rewrite(
                self.table.read_partitions(load_dates).unionByName(new_facts),
                load_dates,
                keep_layout,
            )

    @staticmethod
    def _numbered(reports: DataFrame, after: int) -> DataFrame:
        movements = with_report_date(reports).select(
            [name for name in FACT_LOG_SCHEMA.names if name != "movement_id"]
        )
        return number_rows(
            movements, ["load_date", *REPORT_KEY], "movement_id", start=after + 1
        )


class CurrentVessels:
    """One row per vessel, with the latest non-null value of each attribute.

    Each attribute's report timestamp is stored in `<attribute>_as_of`, so that
    a late-arriving report cannot overwrite a newer value.
    """

    def __init__(
        self, spark: SparkSession, path: str, table_format: str = DEFAULT_FORMAT
    ):
        self.table = Table(spark, path, CURRENT_VESSELS_SCHEMA, table_format)

    def start(self, loads: DataFrame) -> None:
        """Rebuild the table from any number of loads."""
        self.table.overwrite(self._latest(self._sightings(loads)))

    def take_in(self, load: DataFrame) -> None:
        """Upsert a load. Loads may arrive out of order."""
        self.table.merge(
            self._sightings(load),
            lambda existing, new: self._latest(existing.unionByName(new)),
        )

    @staticmethod
    def _sightings(loads: DataFrame) -> DataFrame:
        timestamp = col("timestamp")
        timestamp_columns = {
            f"{name}_as_of": when(isnotnull(name), timestamp)
            for name in VESSEL_ATTRIBUTE_COLUMNS
        }
        timestamp_columns |= {"first_seen": timestamp, "last_seen": timestamp}
        return (
            filter_identified_reports(loads)
            .withColumns(timestamp_columns)
            .select(CURRENT_VESSELS_SCHEMA.names)
        )

    @staticmethod
    def _latest(observations: DataFrame) -> DataFrame:
        latest = {
            name: F.max(F.struct(f"{name}_as_of", name))
            for name in VESSEL_ATTRIBUTE_COLUMNS
        }
        return observations.groupBy("mmsi").agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *(
                struct[field].alias(field)
                for name, struct in latest.items()
                for field in (name, f"{name}_as_of")
            ),
        )
