"""Validation rules for measurements. Ranges are inclusive, and null and NaN are never valid."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, when


class Measure(NamedTuple):
    """A field's valid range and the sentinel that a transmitter sends when the value is unavailable."""

    low: float
    high: float
    unavailable: float


MEASURES = {
    "latitude": Measure(-90.0, 90.0, unavailable=91.0),
    "longitude": Measure(-180.0, 180.0, unavailable=181.0),
    "sog": Measure(0.0, 102.2, unavailable=102.3),
    "cog": Measure(0.0, 359.9, unavailable=360.0),
    "heading": Measure(0.0, 359.0, unavailable=511.0),
    "draught": Measure(0.1, 25.5, unavailable=0.0),
}
STATIONARY_THRESHOLD_KNOTS = 0.5
MIN_UNDER_WAY_KNOTS = 2.0

# Speed range for towing or hauling fishing gear, and the normalized status expected while doing so.
FISHING_KNOTS = (1.0, 5.0)
FISHING_STATUS = "engaged in fishing"


def is_valid(field: str) -> Column:
    """Check whether a measurement field, such as `sog` or `previous.sog`, is within its valid range."""
    measure = MEASURES[field.rpartition(".")[2]]
    return col(field).between(measure.low, measure.high)


def valid_or_null(field: str) -> Column:
    """Return `field` with sentinel and out-of-range values replaced by null."""
    return when(is_valid(field), col(field))


def has_position() -> Column:
    """Check whether the row has a valid latitude and longitude."""
    return is_valid("latitude") & is_valid("longitude")


def is_stationary() -> Column:
    """Check whether the reported speed is valid and below the stationary threshold."""
    return is_valid("sog") & (col("sog") < STATIONARY_THRESHOLD_KNOTS)


def is_under_way() -> Column:
    """Check whether the reported speed is valid and well above drifting speed."""
    return col("sog").between(MIN_UNDER_WAY_KNOTS, MEASURES["sog"].high)
