"""Generators for small input tables that cover many edge cases.

All data is synthetic, including the deliberately malformed values, files and paths.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from emberlake.model import GOLD_TABLES
from emberlake.sources.tables import STREAM_SCHEMAS

NAN = float("nan")
START_TIME = datetime(2025, 4, 28)

# The last two codes sort in opposite order by code point and by UTF-16 code unit.
CODES = [
    *(f"C{number:02}" for number in range(14)),
    "c01",
    " C01",
    "",
    "ﬁ",
    "\U00010330",
]
COUNTRY_NAMES = [
    "Öland",
    "Öland",
    " öland ",
    "ÖLAND",
    "Oland",
    "World",
    "Bloc",
    "",
    'a,"b"\nc',
]
CONTINENTS = ["North", "north", "", None]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SCHEMAS = {
    **STREAM_SCHEMAS,
    "lake_objects": (
        "lake_id bigint, container string, object_path string, size_bytes bigint, modified_at timestamp_ntz"
    ),
    "run_requests": (
        "request_id bigint, lake_id bigint, dataset string, requested_date string, requested_at timestamp_ntz"
    ),
    "group_members": "group_name string, member_group string, member_code string",
    "quality_rules": "rule_id bigint, rule_kind string, column_name string, min_value double, max_value double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "customer": "c_custkey bigint, c_name string",
}


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Generate all input tables and write them to the folder with their rows in random order."""
    rng = random.Random(seed)
    tables = {
        "emissions_panel": _generate_panel(rng),
        "raw_emissions": _generate_raw_records(rng),
        "source_files": _generate_downloads(rng),
        "emission_corrections": _generate_corrections(rng),
        "lake_objects": _generate_lake_objects(rng),
        "run_requests": _generate_requests(rng),
        "group_members": _generate_memberships(rng),
        "quality_rules": _generate_quality_rules(),
        "orders": _generate_orders(rng),
        "customer": [
            (key, rng.choice([None, f"Customer {key}"])) for key in range(-2, 15)
        ],
    }
    for name, rows in tables.items():
        write_table(folder, name, rng.sample(rows, len(rows)))


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to ``<name>.parquet`` using that input table's schema."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, _SCHEMAS[name].split(", "))
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, folder / f"{name}.parquet")


def _random_amount(rng: random.Random) -> float | None:
    """Return None, NaN or a multiple of 1/8. Such multiples sum exactly in any order, which preserves ties."""
    return rng.choice(
        [None, NAN, 0.0, 5.0, 500.0, *(rng.randrange(400) / 8 for _ in range(6))]
    )


def _generate_panel(rng: random.Random) -> list[tuple]:
    def make_row(code: str | None) -> tuple:
        typical = code is not None and rng.random() < 0.96
        name, continent = (
            (f"Land {code}", "North")
            if typical
            else (rng.choice(COUNTRY_NAMES), rng.choice(CONTINENTS))
        )
        year = rng.choice([1750, 1999, 2000, 2010, *range(2015, 2026)])
        population = rng.choice([None, NAN, 0.0, -1.0, 8.0, 64.0, 64.0, 1024.0])
        return (
            name,
            year,
            code,
            continent,
            population,
            *(_random_amount(rng) for _ in range(9)),
        )

    base_rows = [
        make_row(code) for code in [*CODES, None, None, *["C00"] * 9] for _ in range(16)
    ]
    base_rows += [(f"Land {code}", 1900, code, "North", *[None] * 10) for code in CODES]
    rows = []
    for month in range(1, 6):
        missing_codes = rng.sample(CODES[1:], 3)
        retained = [
            values
            for values in base_rows
            if values[2] not in missing_codes and rng.random() < 0.9
        ]
        revised = [make_row(rng.choice(CODES)) for _ in range(3)]
        rows += [
            (date(2025, month, 1), *values)
            for values in retained + revised + rng.sample(retained, 20)
        ]
    return [*rows, (date(2025, 3, 15), "World", 2020, None, None, *[NAN] * 10)]


def _cells(rng: random.Random) -> dict[str, str]:
    """Generate a raw record that passes the quality gate, though cleaning may drop it."""
    code = rng.choice([*CODES, "NA", "004"])
    amounts = [
        "",
        "NA",
        "nan",
        "+3",
        ".5",
        "12.",
        " 7.5 ",
        "1.25e2",
        "-0",
        *(str(rng.randrange(99)) for _ in range(6)),
    ]
    edge_case_years = [
        "2021.0",
        "02021",
        " 2020 ",
        "2.02e3",
        "2020d",
        "0x7E4",
        "",
        "2020\n",
    ]
    return {
        "country": rng.choice(
            [f"Land {code}"] * 20 + [*COUNTRY_NAMES, " ", "None", "none"]
        ),
        "year": rng.choice(["2020", "2021"] * 6 + edge_case_years),
        "iso_code": code,
        "continent": rng.choice(["North"] * 12 + ["", "null"]),
        "population": rng.choice([*amounts, "many", "Infinity"]),
        "gdp": rng.choice(amounts),
        "co2": rng.choice(amounts),
        "coal_co2": rng.choice([*amounts, "7f", "٣"]),
        "note": rng.choice(
            [
                "",
                "back\\",
                'say "hi"',
                '""',
                "two\r\nlines",
                "gap\n\nhere",
                " padded ",
                "$1",
                "#x",
            ]
        ),
    }


_INVALID_RECORDS = [
    {"country": "", "year": "2020.5"},
    {"country": "Bad", "year": "1749"},
    {"country": "Bad", "year": "1e999"},
    {"country": "Bad", "year": "2020", "co2": "12,5"},
    {"country": "Bad", "year": "2020", "co2": "-1e-3"},
    {"country": "NA", "year": "1e30", "co2": "-5"},
    {"country": "Bad", "year": "soon", "co2": "lots"},
]


def _generate_raw_records(rng: random.Random) -> list[tuple]:
    snapshots = [
        [_cells(rng) for _ in range(60)] + [_cells(rng) | invalid]
        for invalid in _INVALID_RECORDS
    ]
    snapshots.append([_cells(rng) | {"year": "FY20"}, dict.fromkeys(_cells(rng))])
    rows = [
        (date(2025, 7, day), *cells.values())
        for day, records in enumerate(snapshots, 1)
        for cells in records
    ]
    return [(record_id, *record) for record_id, record in enumerate(rows)]


def _generate_csv(
    rng: random.Random, header: list[str], records: list[list[str]]
) -> str:
    def format_line(cells: list[str]) -> str:
        needs_quotes = [
            cells == [""] or rng.random() < 0.1 or bool(set(cell) & set('",\r\n'))
            for cell in cells
        ]
        escaped = [
            '"' + cell.replace('"', '""') + '"' if quote else cell
            for cell, quote in zip(cells, needs_quotes)
        ]
        return ",".join(escaped) + rng.choice(["\n", "\n", "\r\n", "\n\r\n"])

    text = rng.choice(["", "\ufeff", "\ufeff\n"]) + "".join(
        map(format_line, [header, *records])
    )
    return text if rng.random() < 0.5 else text.rstrip("\r\n")


def _generate_downloads(rng: random.Random) -> list[tuple]:
    def make_rows(
        header: list[str], count: int, overrides: dict[str, str] | None = None
    ) -> list[list[str]]:
        names = [name.strip().lower().replace(" ", "_") for name in header]
        rows = [_cells(rng) | (overrides or {}) for _ in range(count)]
        cells = [
            [row.get(name, rng.choice(["true", "FALSE", ""])) for name in names]
            for row in rows
        ]
        return [
            (
                row
                if overrides or rng.random() < 0.9
                else row[: rng.randrange(1, len(row))]
            )
            for row in cells
        ]

    basic = ["country", "year", "iso_code", "population", "co2"]
    wide = [
        " Country\t",
        "YEAR",
        "ISO Code",
        "Continent",
        "Population",
        "CO2",
        "Note",
        "a.b`c",
        "Énergie  Use",
        "",
    ]
    duplicate_co2 = ["Year", "Country", "CO2", "co2 "]
    missing_year = ["country", "period"]
    integers = [["9223372036854775807", "9223372036854775808", " +1 ", "2025-01-01"]]
    exports = [
        ("emissions", 1, basic, [make_rows(basic, 40), []]),
        (
            "emissions",
            2,
            basic,
            [make_rows(basic, 5), [["Long", "2020", "LNG", "1", "1", ""]]],
        ),
        ("emissions", 3, duplicate_co2, [make_rows(duplicate_co2, 5)]),
        ("emissions", 4, basic[:3], [make_rows(basic[:3], 5)]),
        (
            "emissions",
            5,
            basic,
            [
                make_rows(basic, 3) + make_rows(basic, 1, invalid)
                for invalid in _INVALID_RECORDS
            ],
        ),
        (
            "emissions",
            6,
            wide,
            [
                make_rows(wide, 50),
                make_rows(wide, 30),
                make_rows(wide, 1, _INVALID_RECORDS[-1]),
                [],
            ],
        ),
        ("gas=100%", 1, missing_year, [make_rows(missing_year, 3)]),
        ("gas=100%", 3, basic, [[]]),
        ("gas=100%", 6, ["fits", "too big", "signed", "day"], [integers]),
    ]
    file_names = [
        "part 0.csv",
        "_part-1.csv",
        ".part-2.csv.gz",
        "é[3]%20.csv",
        "4.csv",
        "5.csv",
        "6.csv",
    ]
    rows = [("emissions", "never.csv", datetime(2025, 10, 9), 404, "Not found")]
    for dataset, day, header, files in exports:
        noon = datetime(2025, 10, day, 12)
        for name, content in zip(file_names, files):
            superseded_at = rng.choice([noon, noon - timedelta(hours=12)])
            rows.append(
                (
                    dataset,
                    name,
                    superseded_at,
                    200,
                    _generate_csv(rng, basic, make_rows(basic, 4)),
                )
            )
            rows.append(
                (
                    dataset,
                    name,
                    noon,
                    rng.choice([200, 399]),
                    _generate_csv(rng, header, content),
                )
            )
            rows.append(
                (
                    dataset,
                    name,
                    noon + timedelta(hours=1),
                    *rng.choice([(400, "Bad request"), (200, None)]),
                )
            )
    return [(file_id, *row) for file_id, row in enumerate(rows)]


def _generate_corrections(rng: random.Random) -> list[tuple]:
    rows = []
    for correction_id in range(300):
        issued_at = START_TIME + timedelta(hours=12 * rng.randrange(12))
        delay = timedelta(
            hours=rng.choice([-1, 0, 1, 72, 72, 900]), microseconds=rng.randrange(2)
        )
        row = (
            correction_id,
            issued_at,
            issued_at + delay,
            rng.choice(["upsert"] * 5 + ["delete"] * 3 + ["UPSERT", None]),
            rng.choice(["Land C00", "Renamed", "", None]),
            rng.choice([1749, 1750, 1800, 2020, 2020, 2024, 2025, 2026, None]),
            rng.choice([*CODES[:6], "C00", "C00", "c01", "", "NEW", None]),
            _random_amount(rng),
            rng.choice([_random_amount(rng)] * 5 + [-1.0]),
        )
        rows += [row] * rng.choice([1, 1, 2, 5])
    return [
        *rows,
        (
            300,
            START_TIME,
            START_TIME + timedelta(days=100),
            "hold",
            None,
            None,
            None,
            None,
            None,
        ),
    ]


_SNAPSHOT_LABELS = [
    "2025-01-01",
    "2025-01-02",
    "2024-02-29",
    "2025-02-29",
    "2025-1-3",
    "2025-01-01 ",
    "latest",
    "",
]


def _generate_lake_objects(rng: random.Random) -> list[tuple]:
    objects = {}
    for lake_id in range(12):
        for label in rng.sample(_SNAPSHOT_LABELS, 4):
            folder = f"snapshot_date={label}"
            bronze = [
                f"emissions/{folder}/a.csv",
                f"emissions/{folder}/{folder}/b.csv",
                f"emissions/{folder}",
            ]
            bronze += [
                f"emissions/old/{folder}/c",
                f"{folder}/d",
                f"emissions/x{folder}/e",
                f"Emissions/{folder}/f",
            ]
            paths = [
                *(("bronze", path, 0) for path in rng.sample(bronze, 3)),
                ("silver", f"emissions/{folder}/_SUCCESS", 1),
                ("silver", f"emissions/{folder}/year=2020/_SUCCESS", 1),
                *(("gold", f"{table}/{folder}/_SUCCESS", 2) for table in GOLD_TABLES),
            ]
            for container, path, hour in paths:
                if rng.random() < 0.9:
                    modified_at = START_TIME + timedelta(hours=hour + rng.randrange(3))
                    objects[lake_id, container, path] = (
                        rng.choice([0, 5, 7, 9]),
                        modified_at,
                    )
    return [(*key, *value) for key, value in objects.items()]


def _generate_requests(rng: random.Random) -> list[tuple]:
    datasets = ["emissions"] * 5 + [
        "emissions/old",
        "emission",
        "snapshot_date=latest",
        "",
    ]
    return [
        (
            request_id,
            rng.choice([0, rng.randrange(13)]),
            rng.choice(datasets),
            rng.choice([None, None, " ", *_SNAPSHOT_LABELS]),
            START_TIME + timedelta(hours=rng.randrange(-1, 4)),
        )
        for request_id in range(-5, 400)
    ]


def _generate_memberships(rng: random.Random) -> list[tuple]:
    chain = [(f"Level {depth}", f"Level {depth + 1}", None) for depth in range(12)]
    cycle = [
        ("World", "Bloc", None),
        ("Bloc", "Level 9", "C02"),
        ("Level 11", "World", None),
        ("Self", "Self", "C03"),
    ]
    codes = [
        (rng.choice(["World", "Bloc", "Level 4", "Level 12"]), None, code)
        for code in [*CODES, *CODES, "NONE"]
    ]
    return [
        *chain,
        *chain[:3],
        *cycle,
        *codes,
        ("Empty", None, None),
        ("Bloc", "Unknown", None),
    ]


def _generate_quality_rules() -> list[tuple]:
    return [
        (-1, "range", "country", 0.0, 1.0),
        (2, "Required", "nothing", None, None),
        (3, "not_null", "snapshot_date", None, None),
        (4, "range", "co2", None, None),
        (5, "range", "gdp", NAN, NAN),
        (6, "not_null", "CO2", None, None),
        (7, "required", "year", None, None),
        (9, "range", "year", 1750.5, 2024.0),
        (10, "not_null", "population", None, None),
        (11, "required", "Year", None, None),
    ]


def _generate_orders(rng: random.Random) -> list[tuple]:
    dates = [None, datetime(1999, 12, 31, 23, 59, 59), datetime(2000, 1, 1)]
    return [
        (
            key,
            rng.choice([None, *range(-2, 20)]),
            rng.choice([-8.0, _random_amount(rng)]),
            rng.choice(dates),
        )
        for key in range(150)
    ]
