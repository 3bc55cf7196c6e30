"""Normalization of manually entered AIS text fields."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat_ws, lit, lower, trim, when


def clean_label(label: Column | str) -> Column:
    """Lowercase the label and trim leading and trailing spaces. Other whitespace is preserved."""
    return lower(trim(label))


def strip_padding(text: Column | str) -> Column:
    """Strip the leading and trailing spaces and `@` characters that transmitters use as padding."""
    return btrim(text, lit(" @"))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose conditions are true as a comma-separated string, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
