"""A small synthetic test dataset that covers edge cases.

Vessel tracks cross the equator, the antimeridian, the North Pole and midnight, with report intervals on
both sides of each time threshold. Field values and raw CSV lines are deliberately corrupted.
"""

import datetime
import math
import random
from collections.abc import Iterator
from itertools import product
from pathlib import Path

from tests.made_up import (
    make_archive_rows,
    csv_line,
    day,
    timestamp_at,
    make_port,
    make_report,
    write_dataset,
    make_zone,
)

PORTS_BY_REGION = {
    "equator": [
        make_port(1, 0.05, -0.06, 1.5, port_code="XAONE", port_name="Ærøvik"),
        make_port(2, -0.05, 0.07, 1.0, port_code="XATWO", port_name="Twin"),
        make_port(3, 0.06, -0.04, 1.5, port_code="xatwo", port_name="twin"),
        make_port(4, -0.05, 0.07, 2.0, port_name="Oz"),
    ],
    "date line": [
        make_port(5, 52.0, 179.99, 2.0, port_code="XBDAY", port_name="Port Tomorrow"),
        make_port(6, 52.06, -179.85, 1.0, port_name="Port Yesterday"),
        make_port(7, 51.9, 179.8, 0.8),
    ],
    "pole": [
        make_port(8, 89.99, 10.0, 1.5),
        make_port(9, 89.9, -150.0, 1.0),
        make_port(10, 89.88, 170.0, 1.0),
    ],
}
UNVISITED_PORTS = [
    make_port(11, -90.0, 0.0, 2.5),
    make_port(12, -30.0, 60.0, 0.0),
    make_port(13, -31.0, 180.0, -1.0, port_name=""),
]
UNVISITED_PORTS += [make_port(14, 0.0, 0.0, math.nan)]

ZONES = [
    make_zone(
        1, [(-0.1, -0.1), (-0.1, 0.1), (0.1, 0.1), (-0.013, 0.002), (0.1, -0.1)], 8.0
    ),
    make_zone(2, [(0.07, 0.08), (-0.07, -0.081), (0.07, -0.08), (-0.07, 0.083)], 0.0),
    make_zone(
        3,
        [
            (52 + 0.07 * math.sin(k / 50), 179.92 + 0.079 * math.cos(k / 50))
            for k in range(314)
        ],
        10.0,
    ),
    make_zone(4, [(51.0, -179.9999), (53.0, -179.9999), (52.0, -179.0)]),
    make_zone(5, [(-80.0, -170.0), (89.95, -160.0), (89.93, 175.0)], math.nan),
    make_zone(6, [(5.0, 5.0), (5.0, 6.0), (5.0, 7.0)], 1.0),
]
PASSAGES = [
    dict(
        zip(
            ("passage_id", "latitude_a", "longitude_a", "latitude_b", "longitude_b"),
            line,
        )
    )
    for line in [
        (1, -0.2, 0.0, 0.2, 0.0),
        (2, 0.0, 0.3, 0.0, -0.3),
        (3, 51.8, 179.995, 52.2, 179.999),
        (4, 52.2, -179.99, 51.8, -179.98),
        (5, 89.95, -179.0, 89.94, 179.0),
    ]
]

# Four IMO numbers with a valid check digit, followed by three invalid values.
IMO_NUMBERS = [9074729, 9176187, 1000007, 2000004, 1111111, 0, None]
SHIP_TYPES = [
    "70",
    " 079 ",
    "\t80",
    "+52",
    "30",
    "30",
    "69",
    "90",
    "70.0",
    "Cargo",
    " TUG ",
    "\xa0tug",
    "",
    None,
]
DESTINATIONS = [
    "XA ONE",
    "xatwo@@",
    "A>B> AERØVIK",
    "ærovik",
    "twins",
    "x",
    " @",
    "UNKNOWN",
]
DESTINATIONS += ["PORT TOMOROW, X", "port tomorow"]
REPORT_INTERVALS = [
    1,
    59,
    60,
    61,
    120,
    300,
    300,
    300,
    450,
    600,
    600,
    899,
    900,
    1800,
    1801,
]

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, -1.0, 1e300]
EDGE_CASE_VALUES = {
    "timestamp": [
        None,
        "",
        "31/02/2024 01:00:00",
        "1/3/2024 01:00:00",
        "01/03/2024 24:00:00",
        "01/03/+2024 01:00:00",
    ]
    + [
        "31/12/1969 23:59:59",
        "12/07/2004 03:00:00",
        "10/03/2024 02:30:00",
        "10/10/1582 12:00:00",
    ]
    + ["01/01/0001 00:00:00", "31/12/9999 23:59:59"],
    "mmsi": [None, 0, -5, 2**63 - 1, -(2**63)],
    "imo": [*IMO_NUMBERS, 2**63 - 1, -9074729],
    "latitude": [*EDGE_CASE_NUMBERS, 91.0, 90.0, -90.0, 33.0],
    "longitude": [*EDGE_CASE_NUMBERS, 181.0, 180.0, -180.0],
    "sog": [*EDGE_CASE_NUMBERS, 0.5, 2.0, 102.2, 102.3],
    "cog": [*EDGE_CASE_NUMBERS, 359.9, 360.0],
    "rot": EDGE_CASE_NUMBERS,
    "heading": [*EDGE_CASE_NUMBERS, 511.0, 359.5],
    "draught": [*EDGE_CASE_NUMBERS, 0.1, 25.5, 5.45, 9.0],
    "length": [*EDGE_CASE_NUMBERS, 1.0, 500.0, 49.9],
    "width": EDGE_CASE_NUMBERS,
    "size_d": EDGE_CASE_NUMBERS,
    "type_of_mobile": [None, "class a", "AtoN"],
    "navigational_status": [None, "   ", "\tMoored", "ENGAGED IN FISHING "],
    "name": [
        None,
        "",
        "5",
        "ÅLESUND",
        "\U0001f6a2",
        "\N{FULLWIDTH TILDE}",
        "N" * 3_000,
    ],
    "callsign": [None, "", "@@@"],
    "ship_type": SHIP_TYPES,
    "cargo_type": [" Category X", "ÉÉ"],
    "destination": [None, "", ">", "d" * 3_000],
    "eta": [None, "00/00/0000 24:60", "05/03/2024 07:08:09", "01/01/1970 00:00"],
}


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    """Generate the edge-case dataset from `seed` and write it to `output_dir`."""
    rng = random.Random(seed)
    simulated_reports = [
        row
        for index, (_, ports) in enumerate(
            product(range(6), PORTS_BY_REGION.values()), start=1
        )
        for row in _simulate_voyages(rng, min(index, 16), ports)
    ]
    reports = [
        _corrupt_row(rng, row) if rng.random() < 0.3 else row
        for row in simulated_reports
    ]
    for row in rng.choices(reports, k=len(reports) // 6):
        duplicate = _corrupt_row(rng, row) if rng.random() < 0.6 else row
        reports.append(
            duplicate
            | {
                "load_date": row["load_date"]
                + datetime.timedelta(rng.choice([0, 0, 1, 2, 8]))
            }
        )
    reports += _remote_stop_reports() + _berth_wait_reports()
    rng.shuffle(reports)
    return write_dataset(
        output_dir,
        ais_reports=reports,
        ais_csv_lines=_generate_csv_lines(rng, reports[:150] + simulated_reports[:150]),
        report_corrections=_generate_corrections(rng, reports[:80]),
        vessel_register=_generate_registry(rng),
        ports=[row for ports in PORTS_BY_REGION.values() for row in ports]
        + UNVISITED_PORTS,
        sea_zones=ZONES,
        passage_lines=PASSAGES,
    )


def _simulate_voyages(
    rng: random.Random, mmsi: int, ports: list[dict]
) -> Iterator[dict]:
    vessel = {
        "type_of_mobile": "Class A",
        "imo": rng.choice(IMO_NUMBERS),
        "callsign": f"Q{rng.randrange(10_000)}",
        "name": f"VESSEL {mmsi}",
        "ship_type": SHIP_TYPES[mmsi % len(SHIP_TYPES)],
        "length": float(rng.randrange(10, 300)),
        "width": 9.0,
    }
    offset_seconds = 80_000
    latitude = ports[0]["latitude"]
    longitude = ports[0]["longitude"]
    for target_port in rng.choices(ports, k=9):
        voyage = {
            "destination": rng.choice(DESTINATIONS),
            "draught": rng.choice([5.0, 5.4, 6.0]),
            "eta": f"{timestamp_at(offset_seconds + 4_000):%d/%m/%Y %H:%M}",
        }
        for steps_left in [*range(8, 0, -1), *[0] * rng.randrange(9)]:
            offset_seconds += rng.choice(REPORT_INTERVALS)
            if steps_left:
                latitude += (
                    target_port["latitude"] - latitude
                ) / steps_left + rng.uniform(-0.004, 0.004)
                longitude += _wrap_longitude(
                    target_port["longitude"] - longitude
                ) / steps_left + rng.uniform(-0.015, 0.015)
            motion = {
                "sog": round(rng.uniform(2, 15), 1) if steps_left else 0.1,
                "cog": float(rng.randrange(360)),
                "navigational_status": (
                    "Under way using engine" if steps_left else " Moored"
                ),
            }
            yield make_report(
                offset_seconds,
                mmsi,
                round(latitude, 3),
                round(_wrap_longitude(longitude), 3),
                **vessel,
                **voyage,
                **motion,
            )
        offset_seconds += rng.choice([0, 0, 0, 0, 0, 70_000, 7 * 86_400 - 9_000])


def _remote_stop_reports() -> list[dict]:
    positions = [
        (-45.0, -100.0),
        (20.0, 120.0),
        (-90.0, 33.0),
        (90.0, 180.0),
        (-12.0, 180.0),
        (-12.0, 179.995),
    ]
    return [
        make_report(
            offset_seconds, 100 + 2 * index + mmsi_offset, latitude, longitude, sog=0.0
        )
        for index, (latitude, longitude) in enumerate(positions)
        for mmsi_offset, offset_seconds in product((0, 1), (85_800, 86_400, 87_600))
    ]


def _berth_wait_reports() -> list[dict]:
    waiting_reports = [
        make_report(offset_seconds, 200, 0.2, -0.06, sog=0.0)
        for offset_seconds in (80_000, 81_800, 83_601, 85_401)
    ]
    return waiting_reports + [
        make_report(offset_seconds, 200, 0.05, -0.06, sog=0.0)
        for offset_seconds in (90_000, 91_800)
    ]


def _wrap_longitude(degrees: float) -> float:
    return (degrees + 180) % 360 - 180


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    return row | {
        column: rng.choice(EDGE_CASE_VALUES[column])
        for column in rng.sample(list(EDGE_CASE_VALUES), 2)
    }


def _generate_csv_lines(rng: random.Random, reports: list[dict]) -> list[dict]:
    valid_report = reports[-1]
    invalid_numbers = product(
        ("mmsi", "imo", "sog", "size_d"), ("Unknown", "7,5", "n/a")
    )
    invalid_integers = product(("mmsi", "imo"), (" 7", "7.0", "9" * 20, "1e3"))
    malformed_lines = [
        csv_line(valid_report | {column: value})
        for column, value in (*invalid_numbers, *invalid_integers)
    ]
    malformed_lines += [
        "",
        "   ",
        ",",
        "," * 25,
        "# Time,Class,Number",
        csv_line(valid_report) + ",",
        csv_line(valid_report)[:40],
    ]
    lines = [csv_line(row) for row in reports] + malformed_lines
    rng.shuffle(lines)
    return [
        *make_archive_rows("north.csv", lines[:200]),
        *make_archive_rows("_ø 1+1=2 %41.csv", lines[190:300]),
        *make_archive_rows("007", lines[300:], header=" "),
        *make_archive_rows("silent.csv", []),
    ]


def _generate_corrections(rng: random.Random, reports: list[dict]) -> list[dict]:
    corrections = [
        (_corrupt_row(rng, row) if rng.random() < 0.3 else row)
        | {
            "correction_id": correction_id,
            "issued_at": timestamp_at(rng.randrange(3)),
            "correction_kind": rng.choice(["amend", "amend", "retract", "Retract"]),
            "draught": rng.choice([None, 7.7]),
            "destination": rng.choice([None, "", "ELSEWHERE"]),
        }
        for correction_id, row in enumerate(rng.choices(reports, k=150))
    ]
    return corrections + corrections[:10]


def _generate_registry(rng: random.Random) -> list[dict]:
    return [
        {
            "entry_id": entry_id,
            "imo": rng.choice([*IMO_NUMBERS[1:6], 5]),
            "valid_from": day(rng.choice([-400, 1, 1, 8, 900])),
            "flag": rng.choice([None, "XA", "xa", "XB"]),
            "gross_tonnage": rng.choice([None, 500, 90_000]),
        }
        for entry_id in range(20)
    ]
