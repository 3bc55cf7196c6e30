"""Builders for small test inputs. All vessels, ports and reports are synthetic."""

import datetime
import json
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline import schemas
from wakeline.plans.bronze import to_bronze

START_TIME = datetime.datetime(2024, 2, 26)

INPUT_SCHEMAS = {
    "ais_reports": schemas.LOADED_FEED_SCHEMA,
    "ais_csv_lines": schemas.CSV_LINES_SCHEMA,
    "report_corrections": schemas.CORRECTIONS_SCHEMA,
    "vessel_register": schemas.VESSEL_REGISTER_SCHEMA,
    "ports": schemas.PORTS_SCHEMA,
    "sea_zones": schemas.SEA_ZONES_SCHEMA,
    "passage_lines": schemas.PASSAGE_LINES_SCHEMA,
}


def timestamp_at(second: int) -> datetime.datetime:
    """Return the UTC timestamp `second` seconds after `START_TIME`."""
    return START_TIME + datetime.timedelta(seconds=second)


def day(offset: int) -> datetime.date:
    """Return the date `offset` days after `START_TIME`."""
    return timestamp_at(offset * 86_400).date()


def make_report(
    second: int = 0, mmsi: int | None = 1, latitude=10.0, longitude=20.0, **overrides
) -> dict:
    """Build a feed row. `load_date` defaults to the report date unless set in `overrides`."""
    timestamp = timestamp_at(second)
    key = {
        "timestamp": f"{timestamp:%d/%m/%Y %H:%M:%S}",
        "mmsi": mmsi,
        "latitude": latitude,
        "longitude": longitude,
    }
    return key | {"load_date": timestamp.date()} | overrides


def make_port(
    port_id: int, latitude: float, longitude: float, radius_nm: float = 1.0, **overrides
) -> dict:
    """Build a row for the ports table."""
    location = {"latitude": latitude, "longitude": longitude, "radius_nm": radius_nm}
    return {"port_id": port_id, "port_name": f"Port {port_id}"} | location | overrides


def make_zone(
    zone_id: int,
    corners: Iterable[tuple[float, float]],
    speed_limit_kn: float | None = None,
) -> dict:
    """Build a sea zone row from (latitude, longitude) corners."""
    vertices = [
        {"latitude": latitude, "longitude": longitude}
        for latitude, longitude in corners
    ]
    return {
        "zone_id": zone_id,
        "zone_kind": "protected",
        "speed_limit_kn": speed_limit_kn,
        "corners": vertices,
    }


def csv_line(row: dict) -> str:
    """Serialize a feed row as a raw CSV line."""
    return ",".join(
        _format_csv_cell(row.get(name)) for name in schemas.FEED_SCHEMA.names
    )


def _format_csv_cell(value: str | float | None) -> str:
    if isinstance(value, str):
        return f'"{value}"' if "," in value else value
    return "" if value is None else json.dumps(value)


def make_archive_rows(
    file_name: str, lines: Sequence[str], header: str = "# Time,Class,Number"
) -> list[dict]:
    """Build one archive row per line of a raw file, including the header."""
    numbered_lines = enumerate([header, *lines], start=1)
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema, filling missing fields with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_loads_df(spark: SparkSession, reports: Iterable[dict]) -> DataFrame:
    """Convert feed rows to a bronze DataFrame that includes `load_date`."""
    return to_bronze(make_df(spark, reports, schemas.LOADED_FEED_SCHEMA))


def make_bronze_df(spark: SparkSession, reports: Iterable[dict]) -> DataFrame:
    """Convert feed rows to a bronze DataFrame without `load_date`."""
    return make_loads_df(spark, reports).drop("load_date")


def write_parquet(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    """Write rows to one Parquet file. Statistics are disabled because they omit NaN, hiding it from DuckDB."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)),
        path,
        write_statistics=False,
    )


def write_dataset(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, ()), schema)
    return str(data_dir)
