"""Explicit schemas for the inputs and the bronze, silver and gold layers. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable fields from `base`, with `columns` overriding types or adding fields."""
    base_types = {field.name: field.dataType for field in base or ()}
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (base_types | columns).items()
        ]
    )


# Position report columns, in the same order as the CSV feed.
FEED_SCHEMA = build_schema(
    timestamp=STRING,
    type_of_mobile=STRING,
    mmsi=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    navigational_status=STRING,
    rot=DOUBLE,
    sog=DOUBLE,
    cog=DOUBLE,
    heading=DOUBLE,
    imo=LONG,
    callsign=STRING,
    name=STRING,
    ship_type=STRING,
    cargo_type=STRING,
    width=DOUBLE,
    length=DOUBLE,
    position_fixing_device_type=STRING,
    draught=DOUBLE,
    destination=STRING,
    eta=STRING,
    data_source_type=STRING,
    size_a=DOUBLE,
    size_b=DOUBLE,
    size_c=DOUBLE,
    size_d=DOUBLE,
)

# Deduplication key: rows that match on these columns (null-safe) are duplicates of the same report.
REPORT_KEY = ("timestamp", "mmsi", "latitude", "longitude")
REPORT_DETAIL_COLUMNS = tuple(
    name for name in FEED_SCHEMA.names if name not in REPORT_KEY
)
VESSEL_ATTRIBUTE_COLUMNS = (
    "imo",
    "callsign",
    "name",
    "type_of_mobile",
    "length",
    "width",
)

LOADED_FEED_SCHEMA = build_schema(FEED_SCHEMA, load_date=DATE)
CSV_LINES_SCHEMA = build_schema(file_name=STRING, line_no=LONG, line_text=STRING)
CORRECTIONS_SCHEMA = build_schema(
    correction_id=LONG,
    issued_at=TimestampNTZType(),
    correction_kind=STRING,
    timestamp=STRING,
    mmsi=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    draught=DOUBLE,
    destination=STRING,
)
VESSEL_REGISTER_SCHEMA = build_schema(
    entry_id=LONG, imo=LONG, valid_from=DATE, flag=STRING, gross_tonnage=LONG
)
PORTS_SCHEMA = build_schema(
    port_id=LONG,
    port_code=STRING,
    port_name=STRING,
    country=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    radius_nm=DOUBLE,
)
SEA_ZONES_SCHEMA = build_schema(
    zone_id=LONG,
    zone_name=STRING,
    zone_kind=STRING,
    speed_limit_kn=DOUBLE,
    corners=ArrayType(build_schema(latitude=DOUBLE, longitude=DOUBLE)),
)
PASSAGE_LINES_SCHEMA = build_schema(
    passage_id=LONG,
    passage_name=STRING,
    latitude_a=DOUBLE,
    longitude_a=DOUBLE,
    latitude_b=DOUBLE,
    longitude_b=DOUBLE,
)

BRONZE_SCHEMA = build_schema(FEED_SCHEMA, timestamp=TIMESTAMP)
SILVER_SCHEMA = build_schema(BRONZE_SCHEMA, eta_ts=TIMESTAMP)

DIM_SHIP_TYPE_CATEGORY_SCHEMA = build_schema(
    ship_type_category_id=STRING, ship_type_category=STRING
)
DIM_SHIP_TYPE_SCHEMA = build_schema(
    ship_type_id=STRING, ship_type_code=STRING, ship_type_category_id=STRING
)
DIM_VESSEL_SCHEMA = build_schema(
    mmsi=LONG,
    imo=LONG,
    callsign=STRING,
    name=STRING,
    type_of_mobile=STRING,
    length=DOUBLE,
    width=DOUBLE,
    vessel_id=STRING,
)
DIM_TIME_SCHEMA = build_schema(
    base_date_time=TIMESTAMP,
    date_id=STRING,
    year=INT,
    month=INT,
    day=INT,
    hour=INT,
    minute=INT,
    second=INT,
    date=STRING,
    time=STRING,
)
FACT_SCHEMA = build_schema(
    movement_id=LONG,
    timestamp=TIMESTAMP,
    imo=LONG,
    sog=DOUBLE,
    cog=DOUBLE,
    rot=DOUBLE,
    heading=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    draught=DOUBLE,
    destination=STRING,
)
KEYED_FACT_SCHEMA = build_schema(
    FACT_SCHEMA, vessel_id=STRING, ship_type_id=STRING, date_id=STRING
)
