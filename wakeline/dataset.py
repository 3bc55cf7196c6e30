"""Access to a directory of input tables and the derived views used by the queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline import schemas
from wakeline.delivery_period import DeliveryPeriod
from wakeline.plans.bronze import to_bronze
from wakeline.plans.silver import read_silver, to_silver_columns, to_silver
from wakeline.sources.line_archive import parse_lines
from wakeline.storage.files import Location
from wakeline.tracks.fixes import to_fixes


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables under `folder`, each a Parquet file or directory named `<table>.parquet`.

    If a materialized `silver` table is present, analyses read it instead of cleaning the reports
    again. Jobs that build silver always recompute it.
    """

    spark: SparkSession
    folder: str

    def reports(self) -> DataFrame:
        """Read the primary network's raw reports, including `load_date`."""
        return self._read("ais_reports", schemas.LOADED_FEED_SCHEMA)

    def csv_lines(self) -> DataFrame:
        """Read the secondary network's CSV files, one row per line."""
        return self._read("ais_csv_lines", schemas.CSV_LINES_SCHEMA)

    def corrections(self) -> DataFrame:
        """Read the primary network's retractions and amendments."""
        return self._read("report_corrections", schemas.CORRECTIONS_SCHEMA)

    def register(self) -> DataFrame:
        """Read the dated entries of the vessel register."""
        return self._read("vessel_register", schemas.VESSEL_REGISTER_SCHEMA)

    def ports(self) -> DataFrame:
        """Read the ports, each defined by a centre and radius."""
        return self._read("ports", schemas.PORTS_SCHEMA)

    def zones(self) -> DataFrame:
        """Read the sea zone polygons."""
        return self._read("sea_zones", schemas.SEA_ZONES_SCHEMA)

    def passages(self) -> DataFrame:
        """Read the passage lines used to count fairway traffic."""
        return self._read("passage_lines", schemas.PASSAGE_LINES_SCHEMA)

    def period(self) -> DeliveryPeriod:
        """Return the date range from the first load to the last."""
        return DeliveryPeriod.of(self.reports())

    def loads(self) -> DataFrame:
        """Return the reports as bronze rows, including `load_date`."""
        return to_bronze(self.reports())

    def bronze(self) -> DataFrame:
        """Return the reports as bronze rows, without `load_date`."""
        return self.loads().drop("load_date")

    def second_bronze(self) -> DataFrame:
        """Parse the secondary network's CSV lines into bronze rows."""
        return to_bronze(
            parse_lines(self.csv_lines()).select(schemas.FEED_SCHEMA.names)
        )

    def silver(self) -> DataFrame:
        """Clean the reports into silver rows with all columns."""
        return to_silver(self.bronze())

    def silver_with(self, *columns: str) -> DataFrame:
        """Return the silver rows projected to the report key and `columns`."""
        stored_silver = self._stored_silver()
        return (
            to_silver_columns(self.loads(), columns)
            if stored_silver is None
            else stored_silver.select(*schemas.REPORT_KEY, *columns)
        )

    def fixes(self, *columns: str) -> DataFrame:
        """Return one position fix per vessel and second, with `columns` from its silver row."""
        stored_silver = self._stored_silver()
        return to_fixes(
            (
                self.loads()
                if stored_silver is None
                else stored_silver.select(*schemas.REPORT_KEY, *columns)
            ),
            columns,
        )

    def _stored_silver(self) -> DataFrame | None:
        location = Location(self.spark, self.folder) / "silver.parquet"
        return read_silver(self.spark, location.uri) if location.exists() else None

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
