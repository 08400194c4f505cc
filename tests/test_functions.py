"""Test column expressions on edge-case values. All inputs, including the malformed ones, are synthetic."""

import json
from decimal import Decimal

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewarden.functions import copy_text
from tablewarden.functions.conform import try_cast_text
from tablewarden.functions.display import build_card_columns
from tablewarden.functions.encoding import LATIN1, UTF8, count_occurrences, decode
from tablewarden.gazetteer import API_COUNTRY
from tablewarden.operators.json_records import parse_records
from tablewarden.session import session_settings
from tablewarden.spec import Field
from tests.made_up import EDGE_CASE_BODIES

# Each example triggers a Spark job, so batch many values per example and disable shrinking.
few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, phases=[Phase.generate]
)


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("field", "fitting", "unfitting"),
    [
        (
            Field("x", "smallint"),
            {" +7 ": 7, "-32768": -32768, "0" * 40 + "1": 1},
            ["", "32768", "7.0", "7.", "1e2", "7 7", "\t7", "7\n", "٧", "0x7", "-"],
        ),
        (
            Field("x", "bigint"),
            {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)},
            [str(2**63)],
        ),
        (
            Field("x", "float"),
            {"0.5": 0.5, " -1.5E+2": -150.0, "1e-60": 0.0},
            ["1e39", "NaN", "Infinity", "1f", "1,5"],
        ),
        (
            Field("x", "decimal(10,2)"),
            {
                "0.005": Decimal("0.01"),
                "-0.005": Decimal("-0.01"),
                "0.004" + "9" * 50: Decimal(0),
                "99999999.994": Decimal("99999999.99"),
                "1.5e3": Decimal(1500),
                "0e99": Decimal(0),
                "1e-999999999": Decimal(0),
            },
            ["99999999.995", "1e8", "1e999999999", ""],
        ),
        (
            Field("x", "boolean"),
            {"t": True, " TRUE ": True, "F": False, "fAlse": False},
            ["", "yes", "1", "tr"],
        ),
        (
            Field("x", "string", width=3),
            {"": "   ", "é": "é  ", " AB   ": " AB", "😀😀😀": "😀😀😀"},
            ["ABCD", "ABC\t"],
        ),
        (Field("x", "string"), {"": "", " a ": " a "}, []),
    ],
)
def test_try_cast_text_casts_valid_values_and_nulls_invalid_ones(
    spark, ansi, field, fitting, unfitting
):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(
            spark, lambda text: try_cast_text(text, field), [*fitting, *unfitting, None]
        )
    assert actual == [*fitting.values(), *[None] * len(unfitting), None]


@few_large_examples
@given(
    st.lists(
        st.lists(
            st.none() | st.text("\\Ntn.\t\n\r\b\f\v é", max_size=6),
            min_size=3,
            max_size=3,
        ),
        min_size=60,
    )
)
def test_format_line_and_split_fields_round_trip(spark, rows):
    def round_trip(values):
        line = copy_text.format_line([values[0], values[1], values[2]])
        return F.when(
            ~copy_text.has_bad_escape(line) & ~line.rlike("[\n\r]"),
            copy_text.split_fields(line),
        )

    assert evaluate(spark, round_trip, rows, "array<string>") == rows


def test_escapes_are_parsed_left_to_right(spark):
    line = "\t".join([r"\\t", r"\\\t", r"\\N", r"\N", ""])
    assert evaluate(spark, copy_text.split_fields, [line]) == [
        ["\\t", "\\\t", "\\N", None, ""]
    ]


def test_unknown_and_incomplete_escapes_are_invalid(spark):
    invalid = ["\\", "a\\\tb", r"\x41", r"\101", r"a\N", r"\N ", r"\\\N", r"\."]
    valid = ["", r"\\", r"\\x", "\\N\t\\N"]
    assert evaluate(spark, copy_text.has_bad_escape, invalid + valid) == [True] * len(
        invalid
    ) + [False] * len(valid)


def test_is_header_requires_exact_copy_syntax(spark):
    valid = [
        'COPY "t" (a, "b_2") FROM stdin;',
        f"COPY t ({', '.join(['c'] * 20_000)}) FROM stdin;",
    ]
    invalid = [
        f"COPY {target} FROM stdin;"
        for target in ("t ()", "t (a,b)", 't ("a)', "s.t (a)", "t (é)", " t (a)")
    ]
    invalid += [valid[0] + suffix for suffix in ("\r", "\n", " ")]
    assert evaluate(spark, copy_text.is_header, valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_decoding_matches_python(spark):
    overlong = b"\xc0\xaf"
    surrogate = b"\xed\xa0\x80"
    out_of_range = b"\xf4\x90\x80\x80"
    raw_values = [
        b"",
        bytes(range(256)),
        "é😀\0".encode(),
        b"\xe9",
        b"\xe9\xef\xbf\xbd\xef\xbf",
    ]
    raw_values += [overlong, surrogate, out_of_range]

    def try_decode_utf8(raw):
        return raw.decode() if raw.decode(errors="ignore").encode() == raw else None

    def decode_and_count_replacements(raw):
        return F.struct(
            decode(raw, F.lit(UTF8)),
            decode(raw, F.lit(LATIN1)),
            count_occurrences(raw, "\ufffd"),
        )

    expected = [
        (try_decode_utf8(raw), raw.decode("latin-1"), raw.count(b"\xef\xbf\xbd"))
        for raw in raw_values
    ]
    assert (
        evaluate(spark, decode_and_count_replacements, raw_values, "binary") == expected
    )


def read_with_python(body):
    def reject_constant(constant):
        raise ValueError(constant)

    def extract_field(item, field):
        value = item.get(field.name)
        if field.type == "string":
            return value if isinstance(value, str) else None
        return value if type(value) is int and -(2**63) <= value < 2**63 else None

    try:
        items = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return None
    if isinstance(items, list) and all(isinstance(item, dict) for item in items):
        return [
            tuple(extract_field(item, field) for field in API_COUNTRY.fields)
            for item in items
        ]
    return None


@st.composite
def nearly_json(draw):
    values = (
        st.none()
        | st.booleans()
        | st.integers(-(2**64), 2**64)
        | st.floats()
        | st.text('s7"\\é\n,]')
    )
    objects = st.dictionaries(
        st.sampled_from([*API_COUNTRY.columns, "end"]),
        values | st.lists(values, max_size=2),
    )
    body = json.dumps(draw(st.lists(objects, max_size=3)))
    index = draw(st.integers(0, len(body)))
    return (
        body[:index]
        + draw(st.sampled_from(["", "", "", *'"\\,]} 0']))
        + body[index + draw(st.integers(0, 1)) :]
    )


@few_large_examples
@given(st.lists(nearly_json(), min_size=40))
def test_parse_records_matches_strict_json_parser(spark, bodies):
    bodies = bodies + EDGE_CASE_BODIES
    assert evaluate(
        spark, lambda _: parse_records("value", API_COUNTRY), bodies
    ) == list(map(read_with_python, bodies))


def test_long_json_string_is_not_truncated(spark):
    name = 'a"\\' * 200_000
    [[record]] = evaluate(
        spark,
        lambda _: parse_records("value", API_COUNTRY),
        [json.dumps([{"name": name}])],
    )
    assert record.name == name


def test_cards_render_nulls_as_empty_strings(spark):
    countries = spark.createDataFrame(
        [("A", "n a", " N", "C", 0), (None,) * 5], API_COUNTRY.ddl
    )
    assert countries.select(build_card_columns("/{code}/{code2}.png")).collect() == [
        ("/A/n a.png", " N", "C", "0 habs"),
        ("//.png", "", "", " habs"),
    ]
