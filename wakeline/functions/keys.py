"""Surrogate keys for the gold model, and IMO number validation.

Every key is derived deterministically from its row. Facts and dimensions use the same expressions,
so their keys match without a lookup join and are stable across loads.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, floor, lit, replace, sha2

from wakeline.functions.times import utc_clock

# Weights applied to the first six digits of an IMO number to compute its check digit.
IMO_WEIGHTS = (7, 6, 5, 4, 3, 2)


def hash_key(text: Column | str) -> Column:
    """Return the SHA-256 hash as 64 lowercase hex digits, or null for null input."""
    return sha2(text, 256)


def vessel_id() -> Column:
    """Return the hash of `mmsi-imo-name`, omitting null fields and their separators."""
    return hash_key(concat_ws("-", "mmsi", "imo", "name"))


def date_id(timestamp: Column | str) -> Column:
    """Format `timestamp` as `yyyyMMddHHmmss` in UTC."""
    digits = utc_clock(timestamp).cast("string")
    for separator in "- :":
        digits = replace(digits, lit(separator))
    return digits


def is_well_formed_imo(imo: Column) -> Column:
    """Check whether an IMO number has seven digits and ends in a valid check digit."""
    digits = [
        floor(imo / 10**exponent) % 10 for exponent in range(len(IMO_WEIGHTS), 0, -1)
    ]
    weighted_sum = sum(digit * weight for digit, weight in zip(digits, IMO_WEIGHTS))
    return imo.between(1_000_000, 9_999_999) & (weighted_sum % 10 == imo % 10)
