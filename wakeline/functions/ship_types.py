"""Mapping of AIS ship type codes to categories."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at, when

# Inclusive range of AIS ship type codes for each category.
CATEGORY_CODES = {
    "Cargo": (70, 79),
    "Tanker": (80, 89),
    "Passenger": (60, 69),
    "Tug": (52, 52),
    "Fishing": (30, 30),
}
OTHER = "Other"
CATEGORIES = (*CATEGORY_CODES, OTHER)


def ship_type_code(ship_type: str = "ship_type") -> Column:
    """Parse the ship type as an integer, returning null for text labels, decimals and missing values.

    The regex check stops the cast from throwing internally on every label, which is ten times slower.
    """
    text = col(ship_type)
    return when(text.rlike(r"^\s*[+-]?\d+\s*\z"), text.try_cast("int"))


def ship_category(
    ship_type: str = "ship_type", *, match_labels: bool = False
) -> Column:
    """Map a ship type code to its category, or to `Other` for unmapped codes, text labels and null.

    With `match_labels`, normalized labels that name a category, such as `tanker`, are also mapped.
    """
    code_map_args = [
        lit(item)
        for name, (first, last) in CATEGORY_CODES.items()
        for code in range(first, last + 1)
        for item in (code, name)
    ]
    candidates = [try_element_at(create_map(code_map_args), ship_type_code(ship_type))]
    if match_labels:
        candidates += [
            when(col(ship_type) == name.lower(), name) for name in CATEGORY_CODES
        ]
    return coalesce(*candidates, lit(OTHER))
