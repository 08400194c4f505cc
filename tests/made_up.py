"""A small gazetteer of edge-case test data. All values, including the corrupted text and bytes, are synthetic.

Values come from small pools, so ties, duplicates and collisions are frequent. One hot key holds a third of each log.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewarden.gazetteer import CONTINENTS, GAZETTEER, SCHEMAS, STAGED_NAMES

Row = dict[str, Any]

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
NAN, INFINITY = float("nan"), float("inf")

TEXTS = [
    "",
    " ",
    "NULL",
    "NA",
    "\\N",
    "\\.",
    "\\",
    "a\\tb",
    "tab\there",
    "two\nlines",
    "cr\r",
    "\b\f\v",
    "nul\0",
    '"q"',
    "Alder",
    "alder",
    "Alder ",
    " Alder",
    "Alders",
    "Older",
    "Aldér",
    "Aldèr",
    "Ald\ufffdr",
    "\ufffdld\ufffdr",
    "Äldér",
    "Alde\u0301r",
    "Ольха",
    "Ол\ufffdха",
    "😀x",
    "\ufffdx",
    "\uffff",
    "\u2028",
    "\ufeffmark",
    "100",
    "20",
    "COMMIT;",
    "long" * 700,
]
POPULATIONS = [
    0,
    1,
    -1,
    7,
    7,
    20,
    100,
    100,
    699,
    700,
    701,
    5000,
    70_000,
    INT_MAX,
    -INT_MAX - 1,
]
FLOATS = [
    0.0,
    -0.0,
    0.1,
    45.9,
    45.9,
    71.5,
    120.0,
    -3.0,
    1e-40,
    3e38,
    NAN,
    INFINITY,
    -INFINITY,
]
DECIMALS = [
    None,
    Decimal("0.00"),
    Decimal("-0.50"),
    Decimal("12.30"),
    Decimal("99999999.99"),
]
CODES = [f"X{index:02}" for index in range(30)] + ["xab", "XAB", "XA", "XA ", "", "É😀"]
UNKNOWN_CODES = ["ZZZ", "x00", "LONG"]
IDS = [*range(1, 300), 0, -5, 2**40, 2**53 + 1, LONG_MAX - 1, LONG_MAX, -LONG_MAX - 1]

# Raw dump fields to substitute for well-formed values; only some are valid for their column's type.
EDGE_CASE_FIELDS = [
    "",
    " ",
    "\\N",
    "\\\\N",
    "+7",
    " 7 ",
    "007",
    "-0",
    "7 7",
    "7.0",
    "7.",
    ".5",
    "1e2",
    "1E-3",
    "0e50",
    "1e39",
    "1e-60",
    "0.005",
    "-0.005",
    "99999999.994",
    "99999999.995",
    "32767",
    "40000",
    "2147483648",
    "9223372036854775808",
    "NaN",
    "Infinity",
    "1f",
    "0x1",
    "٧",
    "7\\n",
    "\\t7",
    "T",
    " false ",
    "yes",
    "1",
    "AB   ",
    "ABCD",
    "a\\",
    "\\x41",
    "a\\N",
    "\\\\\\\\t",
    "asia",
    "Asia ",
]
EDGE_CASE_JSON_VALUES = [
    "null",
    "true",
    "0",
    "-0",
    "7",
    "7.0",
    "1e2",
    '"7"',
    '""',
    '"s"',
    '"null"',
    "[]",
    '{"code":"X00","code":1}',
    str(LONG_MAX),
    str(LONG_MAX + 1),
    str(-LONG_MAX - 1),
    '"\\u0058\\u00300"',
    '"\\ud83d\\ude00\\\\\\""',
]
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "[]",
    " [ ]\n",
    "[{}]",
    "[{},{}]",
    "null",
    '"[]"',
    "{}",
    '{"code":"X00"}',
    "<html>",
    "[null]",
    "[1]",
    '[{"code":"X00"},"{}"]',
    '[[{"code":"X00"}]]',
    '[{"code":"X00"}',
    '[{"code":"X00"},{"co',
    '[{"code":"X00"}] x',
    '[{"code":"X00"}][]',
    '[{"code":"X00"}],[]',
    '[{"code":"X00"},]',
    "[{'code':'X00'}]",
    '[{"population":NaN}]',
    '[{"population":07}]',
    '[{"name":"a\tb"}]',
    '[{"note":"\\x"}]',
    '[{"code":"X00"}],[{"end":""}]]',
    '[{"end":""}]',
    '[{"code":[x]}]',
    '[{"name":"\\u0e9", "code":"X00"}]',
]


def make_tables(seed: int) -> dict[str, list[Row]]:
    rng = random.Random(seed)
    tables = _make_published_tables(rng)
    return {
        **tables,
        **_make_staged_tables(rng, tables),
        "dump_lines": _make_dump_lines(rng),
        "city_changes": _make_city_changes(rng, tables["city"]),
        "country_changes": _make_country_changes(rng),
        "city_lookups": _make_lookups(rng),
        "api_responses": _make_responses(rng, tables["country"]),
    }


def write_tables(tables: dict[str, list[Row]], data_dir: Path) -> str:
    """Write every gazetteer table as Parquet. Omitted tables are written empty, and missing values are null."""
    for name, ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def city(city_id: int | None, code: str | None = "AAA", **values: Any) -> Row:
    return {
        "id": city_id,
        "name": "Alder",
        "country_code": code,
        "district": "Vale",
        "population": 100,
        **values,
    }


def country(code: str | None, capital: int | None = None, **values: Any) -> Row:
    row = dict.fromkeys(GAZETTEER["country"].columns)
    texts = {
        "name": "Aland",
        "continent": "Asia",
        "region": "East",
        "local_name": "Al",
        "government_form": "Council",
    }
    numbers = {"surface_area": 1.5, "population": 9, "capital": capital}
    return {**row, **texts, **numbers, "code": code, "code2": "AA", **values}


def language(code: str | None, name: str | None = "Alish", **values: Any) -> Row:
    return {
        "country_code": code,
        "language": name,
        "is_official": True,
        "percentage": 50.0,
        **values,
    }


def change(
    change_id: int, row: Row, op: str = "save", batch_id: int | None = None
) -> Row:
    """Build a change record whose timestamps increase with its id. By default, each change gets its own batch."""
    made_at = datetime(2024, 3, 1) + timedelta(minutes=change_id)
    timestamps = {"made_at": made_at, "received_at": made_at}
    return {
        **row,
        **timestamps,
        "change_id": change_id,
        "batch_id": batch_id or change_id,
        "op": op,
    }


def dump_text(**tables: list[Row]) -> str:
    """Return the text of a complete dump with one COPY block per given table."""
    lines = []
    for name, rows in tables.items():
        columns = GAZETTEER[name].columns
        lines.append(f"COPY {name} ({', '.join(columns)}) FROM stdin;")
        lines += [
            "\t".join(format_dump_field(row[column]) for column in columns)
            for row in rows
        ] + ["\\."]
    return "\n".join([*lines, "COMMIT;"])


def dump_lines(dumps_by_id: dict[int, str]) -> list[Row]:
    return [
        {"dump_id": dump_id, "line_no": line_no, "raw": raw}
        for dump_id, text in dumps_by_id.items()
        for line_no, raw in enumerate(text.encode().split(b"\n"), start=1)
    ]


def _make_edge_case_city(rng: random.Random, city_id: int | None, code: str) -> Row:
    texts = {"name": rng.choice(TEXTS), "district": rng.choice(TEXTS[::4])}
    return city(city_id, code, **texts, population=rng.choice(POPULATIONS))


def _make_edge_case_country(
    rng: random.Random, code: str, capital: int | None, floats: list[float] = FLOATS
) -> Row:
    return country(
        code,
        capital,
        name=rng.choice(TEXTS),
        continent=rng.choice(CONTINENTS),
        region=rng.choice(["", "East", "east"]),
        surface_area=rng.choice(floats),
        indep_year=rng.choice([None, -32768, 7, 1990]),
        population=rng.choice(POPULATIONS),
        life_expectancy=rng.choice([None, *floats]),
        gnp=rng.choice(DECIMALS),
        gnp_old=rng.choice(DECIMALS),
        head_of_state=rng.choice([None, "", "Ada"]),
        code2=rng.choice(["NA", "A", "", "É😀"]),
    )


def _make_published_tables(rng: random.Random) -> dict[str, list[Row]]:
    """Put city n + 1 in country n. Capital references form a 20-country chain, a cycle, and a path into the cycle."""
    code_by_id = {index + 1: CODES[index] for index in range(26)}
    code_pool = [*CODES[:26], *CODES[30:], *UNKNOWN_CODES, *[CODES[0]] * 18]
    capitals = [*range(2, 22), None, 23, 24, 22, 22, 9999, 40, 41]
    capitals += rng.choices([None, *IDS], k=len(CODES) - len(capitals))
    countries = [
        _make_edge_case_country(rng, code, capital)
        for code, capital in zip(CODES, capitals)
    ]
    for index, row in enumerate(countries[:21]):
        row["continent"] = "Europe" if index else "Oceania"
    return {
        "city": [
            _make_edge_case_city(
                rng, city_id, code_by_id.get(city_id, rng.choice(code_pool))
            )
            for city_id in IDS
        ],
        "country": countries,
        "country_language": [
            language(
                code,
                name,
                is_official=rng.random() < 0.4,
                percentage=rng.choice(FLOATS),
            )
            for code in (*CODES[:8], *CODES[30:], "ZZZ")
            for name in rng.sample(TEXTS, 6)
        ],
    }


def _make_valid_tables(
    rng: random.Random, n_cities: int, floats: list[float]
) -> dict[str, list[Row]]:
    """Build three tables that satisfy all constraints. Each capital is in the next country, forming one cycle."""
    codes = rng.sample(CODES[:30], min(30, 1 + n_cities // 4))
    ids = rng.sample(IDS[-40:] if n_cities < 20 else IDS, n_cities)
    return {
        "city": [
            _make_edge_case_city(rng, city_id, codes[i % len(codes)])
            for i, city_id in enumerate(ids)
        ],
        "country": [
            _make_edge_case_country(rng, code, ids[(i + 1) % len(codes)], floats)
            for i, code in enumerate(codes)
        ],
        "country_language": [
            language(code, rng.choice(TEXTS), percentage=rng.choice(floats))
            for code in codes
        ],
    }


def _make_staged_tables(
    rng: random.Random, published: dict[str, list[Row]]
) -> dict[str, list[Row]]:
    staged = {name: [] for name in STAGED_NAMES}
    for load_id in range(30):
        load = _make_valid_tables(
            rng, 150 if load_id == 1 else rng.randint(1, 12), FLOATS
        )
        for _ in range(load_id % 4):
            name = rng.choice([name for name, rows in load.items() if rows])
            row = rng.choice(load[name])
            match rng.randrange(6):
                case 0:
                    row[rng.choice(list(row))] = None
                case 1:
                    load[name] += [{**row, GAZETTEER[name].key[-1]: None}] * 2
                case 2:
                    load[name] += [row] * rng.randint(1, 2)
                case 3:
                    load["country"].append(
                        country("XAB", continent=rng.choice(["asia", "Asia ", ""]))
                    )
                case 4:
                    load[name].remove(row)
                case 5:
                    load["city"] += [
                        *map(dict, rng.sample(published["city"], 5)),
                        city(7777, "x00"),
                    ]
        if load_id == 1:
            load["country"].pop(0)
            load["city"] += [_make_edge_case_city(rng, 1, "X00") for _ in range(150)]
        for name, rows in load.items():
            staged[name] += [{**row, "load_id": load_id} for row in rows]
    staged["country_language"].append({**language("X00"), "load_id": 99})
    staged["city"].append({"load_id": 98})
    return {
        STAGED_NAMES[name]: [
            {**row, "row_id": row_id}
            for row_id, row in enumerate(rng.sample(rows, len(rows)))
        ]
        for name, rows in staged.items()
    }


def _make_dump_lines(rng: random.Random) -> list[Row]:
    dumps = [
        _make_dump(rng, 300 if dump_id == 0 else rng.randint(1, 8), faults=dump_id % 3)
        for dump_id in range(90)
    ]
    dumps += [
        [b"COMMIT;"],
        [b"-- nothing"],
        [b"\\.", b"COMMIT;", b"\\."],
        [b"COPY other (a) FROM stdin;", b"COMMIT;"],
    ]
    edge_case_dump = []
    for table in GAZETTEER:
        edge_case_dump += [
            f"COPY {table.name} ({', '.join(table.columns)}) FROM stdin;"
        ]
        edge_case_dump += [
            "\t".join([field] * len(table.columns)) for field in EDGE_CASE_FIELDS
        ] + ["\\."]
    dumps.append([line.encode() for line in edge_case_dump])
    lines = [
        {"dump_id": dump_id, "line_no": line_no, "raw": raw}
        for dump_id, dump in enumerate(dumps)
        for line_no, raw in enumerate(dump, start=1)
    ]
    return rng.sample(lines, len(lines))


def _make_dump(rng: random.Random, n_cities: int, faults: int) -> list[bytes]:
    blocks = [['COPY "remark" (body) FROM stdin;', "", "COMMIT;", "a\tb\\", "\\."]]
    for name, rows in _make_valid_tables(rng, n_cities, FLOATS[:-3]).items():
        for chunk in (rows[:2], rows[2:]):
            columns = [
                column
                for column in rng.sample(list(rows[0]), len(rows[0]))
                if column != "gnp_old"
            ]
            columns_sql = ", ".join(
                rng.choice([column, f'"{column}"']) for column in columns
            )
            header = f"COPY {name} ({columns_sql}) FROM stdin;"
            blocks.append(
                [
                    header,
                    *(
                        "\t".join(format_dump_field(row[column]) for column in columns)
                        for row in chunk
                    ),
                    "\\.",
                ]
            )
    lines = [
        line.encode() for block in rng.sample(blocks, len(blocks)) for line in block
    ] + [b"COMMIT;"]
    if rng.random() < 0.4:
        lines.insert(rng.choice([0, len(lines)]), b"SET client_encoding = 'LATIN1';")
    for _ in range(faults):
        index = rng.randrange(len(lines))
        line, fields = lines[index], lines[index].split(b"\t")
        fields[rng.randrange(len(fields))] = rng.choice(
            [b"\\N", rng.choice(EDGE_CASE_FIELDS).encode()]
        )
        mutated_line = b"\t".join(fields)
        lines[index : index + 1] = rng.choice(
            [
                [],
                [],
                [line, line],
                [line + b"\xe9"],
                [line + b"\t"],
                [line + b"\r"],
                [mutated_line],
                [mutated_line],
            ]
        )
    return lines


def format_dump_field(value: Any) -> str:
    if value is None:
        return "\\N"
    escapes = {
        "\\": "\\\\",
        "\t": "\\t",
        "\n": "\\n",
        "\r": "\\r",
        "\b": "\\b",
        "\f": "\\f",
        "\v": "\\v",
    }
    return str(value).translate(str.maketrans(escapes))


def _random_timestamp(rng: random.Random) -> datetime:
    """Pick one of a few timestamps near midnight or the North American daylight saving time gap on 10 March."""
    offset = timedelta(
        days=rng.choice([0, 0, 1, 3, 12]),
        hours=rng.choice([0, 2, 24]),
        microseconds=rng.choice([0, -1]),
    )
    return datetime(2024, 3, 10) + offset


def _random_requested_id(rng: random.Random) -> int | None:
    return (
        100
        if rng.random() < 1 / 3
        else rng.choice([None, 9999, 8888, 21, 23, 40, *IDS[-30:]])
    )


def _make_change_log(rng: random.Random, rows: list[Row]) -> list[Row]:
    """Assign each row a change id, timestamps and an operation, then duplicate some of the records."""
    changes = []
    for change_id, row in enumerate(rows):
        made_at = _random_timestamp(rng)
        delay = timedelta(seconds=rng.choice([0, 600, 600.000001, 500_000]))
        op = rng.choices(["save", "delete", "SAVE", ""], [70, 26, 2, 2])[0]
        changes.append(
            {
                "change_id": change_id,
                "made_at": made_at,
                "received_at": made_at + delay,
                "op": op,
                **row,
            }
        )
    return changes + rng.choices(changes, k=len(changes) // 10)


def _make_city_changes(rng: random.Random, cities: list[Row]) -> list[Row]:
    rows = []
    for _ in range(500):
        base = city(
            _random_requested_id(rng),
            rng.choices(["X00", "X26", "XA ", "ZZZ"], [9, 3, 3, 1])[0],
        )
        row = dict(
            rng.choice(
                [
                    base,
                    base,
                    _make_edge_case_city(rng, base["id"], "X01"),
                    rng.choice(cities[30:]),
                ]
            )
        )
        if rng.random() < 0.05:
            row[rng.choice(list(row))] = None
        rows.append({**row, "batch_id": rng.randrange(250)})
    return _make_change_log(rng, rows)


def _make_country_changes(rng: random.Random) -> list[Row]:
    rows = [
        {
            "code": rng.choice(
                [None, "X19", "X22", "X26", "X27", "X28", "X29 ", "XA ", *UNKNOWN_CODES]
            ),
            "code2": rng.choice([None, "NA", "NA", "A", "AB  ", "ABC", "É😀"]),
            "name": rng.choice([None, *TEXTS]),
            "continent": rng.choice([None, "asia", *CONTINENTS]),
            "population": rng.choice([None, INT_MAX + 1, -INT_MAX - 2, *POPULATIONS]),
        }
        for _ in range(150)
    ]
    return _make_change_log(rng, rows)


def _make_lookups(rng: random.Random) -> list[Row]:
    return [
        {
            "request_id": rng.randrange(20),
            "asked_at": _random_timestamp(rng),
            "id": _random_requested_id(rng),
        }
        for _ in range(400)
    ]


def _make_responses(rng: random.Random, countries: list[Row]) -> list[Row]:
    api_fields = ["code", "code2", "name", "continent", "population"]

    def make_json_object() -> str:
        row = rng.choice(countries[:3] + countries[-4:])
        members = [
            f'"{name}": {json.dumps(row[name], ensure_ascii=rng.random() < 0.5)}'
            for name in api_fields
        ]
        extra_keys = rng.choices(
            [*api_fields, "Code", "scode", "", "c\\u006fde", "a.b"],
            k=rng.choice([0, 0, 1, 3]),
        )
        members += [
            f'"{name}":{rng.choice(EDGE_CASE_JSON_VALUES)}' for name in extra_keys
        ]
        return (
            "{"
            + ",\n".join(rng.sample(members, len(members) - (rng.random() < 0.2)))
            + "}"
        )

    bodies = [
        *EDGE_CASE_BODIES,
        *(
            "[" + ",".join(make_json_object() for _ in range(rng.randrange(9))) + "]"
            for _ in range(60)
        ),
    ]
    rows = [
        {"response_id": index, "fetched_at": _random_timestamp(rng), "body": body}
        for index, body in enumerate(bodies)
    ]
    return rows + rng.choices(rows, k=15)
