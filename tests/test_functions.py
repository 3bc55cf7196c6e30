"""Test column expressions against literal expected values."""

import hashlib
import math

import pytest
from pyspark.sql.functions import array, col, lit

from wakeline.functions.geo import (
    NM_PER_DEGREE,
    Position,
    bearing,
    distance_nm,
    position,
    destination_point,
)
from wakeline.functions.grid import Grid
from wakeline.functions.keys import date_id, is_well_formed_imo, vessel_id
from wakeline.functions.ship_types import ship_category
from wakeline.functions.text import clean_label, strip_padding
from wakeline.functions.times import ETA_PATTERN, REPORT_TIME_PATTERN, parse_utc


def evaluate(spark, expression, schema: str, inputs) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def assert_evaluates_to(spark, expression, schema: str, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate(spark, expression, schema, expected))) == expected
    )


def test_report_timestamps_are_parsed_strictly_as_utc(spark):
    valid_cases = {
        "05/03/2024 07:08:09": "20240305070809",
        "29/02/2024 23:59:59": "20240229235959",
        "10/03/2024 02:30:00": "20240310023000",
        "01/01/0001 00:00:00": "00010101000000",
    }
    invalid_inputs = [
        "31/02/2024 07:08:09",
        "05/03/2024 24:00:00",
        "5/3/2024 07:08:09",
        "05/03/2024 07:08",
    ]
    invalid_inputs += [
        " 05/03/2024 07:08:09",
        "05/03/+12024 07:08:09",
        "05/03/-2024 07:08:09",
        "",
        None,
    ]
    assert_evaluates_to(
        spark,
        date_id(parse_utc("text", REPORT_TIME_PATTERN)),
        "text string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_eta_with_seconds_is_rejected_unless_pattern_allows_it(spark):
    expected = {"05/03/2024 07:08": "20240305070800", "05/03/2024 07:08:09": None}
    assert_evaluates_to(
        spark, date_id(parse_utc("eta", ETA_PATTERN)), "eta string", expected
    )
    expected["05/03/2024 07:08:09"] = "20240305070809"
    assert_evaluates_to(
        spark, date_id(parse_utc("eta", ETA_PATTERN + "[:ss]")), "eta string", expected
    )


def test_trimming_strips_spaces_but_not_other_whitespace(spark):
    labels = {
        " Moored ": "moored",
        "   ": "",
        "\tTug": "\ttug",
        "\xa0É": "\xa0é",
        None: None,
    }
    assert_evaluates_to(spark, clean_label("text"), "text string", labels)
    assert_evaluates_to(
        spark, strip_padding("text"), "text string", {"@ A @B@ @": "A @B"}
    )


def test_ship_category_maps_integer_codes(spark):
    mapped_cases = {
        "30": "Fishing",
        "+52": "Tug",
        "60": "Passenger",
        "69": "Passenger",
        "070": "Cargo",
        "\t79": "Cargo",
    }
    mapped_cases |= {"80": "Tanker", "89": "Tanker"}
    fallback_cases = dict.fromkeys(
        ["31", "59", "90", "-70", "70.0", "7" * 30, "\x0170", "cargo", "", None],
        "Other",
    )
    assert_evaluates_to(
        spark, ship_category(), "ship_type string", mapped_cases | fallback_cases
    )


def test_ship_category_matches_labels_when_enabled(spark):
    expected = {
        "cargo": "Cargo",
        "tug": "Tug",
        "80": "Tanker",
        "\ttug": "Other",
        "sailing": "Other",
    }
    assert_evaluates_to(
        spark, ship_category(match_labels=True), "ship_type string", expected
    )


def test_vessel_id_skips_null_fields(spark):
    hash_inputs = {
        (1, 2, "Å"): "1-2-Å",
        (1, None, "5"): "1-5",
        (1, 5, None): "1-5",
        (1, None, ""): "1-",
    }
    expected = {
        row: hashlib.sha256(text.encode()).hexdigest()
        for row, text in hash_inputs.items()
    }
    assert_evaluates_to(
        spark, vessel_id(), "mmsi long, imo long, name string", expected
    )


def test_imo_requires_seven_digits_and_valid_check_digit(spark):
    expected = {
        9074729: True,
        9074728: False,
        0: False,
        19074729: False,
        -(2**63): False,
        None: None,
    }
    assert_evaluates_to(spark, is_well_formed_imo(col("imo")), "imo long", expected)


def test_distance_is_accurate_from_centimetres_to_antipodes(spark):
    expected_degrees = {
        (52.0, 4.0, 52.0, 4.0): 0.0,
        (10.0, 180.0, 10.0, -180.0): 0.0,
        (0.0, 0.0, 1e-7, 0.0): 1e-7,
        (0.0, 179.5, 0.0, -179.5): 1.0,
        (89.0, 0.0, 89.0, 180.0): 2.0,
        (30.0, 10.0, -30.0, -170.0): 180.0,
    }
    distance = distance_nm(position(), Position(col("y"), col("x"))) / NM_PER_DEGREE
    schema = "latitude double, longitude double, y double, x double"
    assert evaluate(spark, distance, schema, expected_degrees) == pytest.approx(
        list(expected_degrees.values()), rel=1e-7, abs=0
    )
    assert evaluate(spark, distance, schema, [(1.0, None, 2.0, 3.0)]) == [None]


def test_destination_point_inverts_bearing_and_distance(spark):
    target = Position(lit(88.0), lit(-179.0))
    destination = destination_point(
        position(), bearing(position(), target), distance_nm(position(), target)
    )
    origins = [(87.0, 179.0), (-40.0, 20.0), (89.9, 1.0)]
    assert (
        max(
            evaluate(
                spark,
                distance_nm(destination, target),
                "latitude double, longitude double",
                origins,
            )
        )
        < 1e-8
    )


def test_cell_ids_preserve_order_and_round_trip(spark):
    grid = Grid(128)
    schema = "latitude double, longitude double"
    points = [
        (-90.0, -180.0),
        (-90.0, 180.0),
        (-0.001, -0.001),
        (0.0, 0.0),
        (90.0, 180.0),
    ]
    ids = evaluate(spark, grid.cell_id(position()), schema, points)
    assert ids == sorted(set(ids))
    cells = evaluate(
        spark, array(*grid.unpack(grid.cell_id(position()))), schema, points
    )
    assert cells == [
        [math.floor(degrees * 128) for degrees in point] for point in points
    ]
