r"""Parse and format the text rows of a `COPY ... FROM stdin` block.

Fields are tab-delimited, a field equal to `\N` is null, and a backslash starts an escape sequence. Spark's CSV reader
is unsuitable for this format because it cannot distinguish empty strings from nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_FIELD = r"\N"
BLOCK_TERMINATOR = r"\."
COMMIT = "COMMIT;"
LATIN1_DECLARATION = "SET client_encoding = 'LATIN1';"

# Maps the letter of each escape sequence to the control character it represents.
ESCAPES = {"t": "\t", "n": "\n", "r": "\r", "b": "\b", "f": "\f", "v": "\v"}

_BACKSLASH = "\\"
_IDENTIFIER_PATTERN = r'(?:[A-Za-z0-9_]++|"[A-Za-z0-9_]++")'
_HEADER_PATTERN = rf"\ACOPY ({_IDENTIFIER_PATTERN}) \(({_IDENTIFIER_PATTERN}(?:, {_IDENTIFIER_PATTERN})*+)\) FROM stdin;\z"
_NULL_OR_ESCAPE_PATTERN = rf"(?<![^\t])\\N(?![^\t])|\\[\\{''.join(ESCAPES)}]"


def is_header(line: Column) -> Column:
    return line.startswith("COPY ") & line.rlike(_HEADER_PATTERN)


def parse_header_table(header: Column) -> Column:
    return F.translate(F.regexp_extract(header, _HEADER_PATTERN, 1), '"', "")


def parse_header_columns(header: Column) -> Column:
    return F.split(
        F.translate(F.regexp_extract(header, _HEADER_PATTERN, 2), '" ', ""), ","
    )


def format_header(table: str, columns: Sequence[str]) -> str:
    """Format a COPY block header. Columns are quoted because names such as `language` are SQL keywords."""
    quoted_columns = ", ".join(f'"{column}"' for column in columns)
    return f"COPY {table} ({quoted_columns}) FROM stdin;"


def has_bad_escape(line: Column) -> Column:
    """Check whether `line` contains a backslash that is not part of a null marker or a known escape sequence."""
    return line.contains(_BACKSLASH) & F.regexp_replace(
        line, _NULL_OR_ESCAPE_PATTERN, ""
    ).contains(_BACKSLASH)


def split_fields(line: Column) -> Column:
    """Split a data line into fields, decoding null markers and escape sequences."""
    fields = F.split(line, "\t")
    return F.when(
        line.contains(_BACKSLASH), F.transform(fields, _decode_field)
    ).otherwise(fields)


def format_line(values: Sequence[Column]) -> Column:
    """Cast `values` to strings and serialize them as a data line. This is the inverse of `split_fields`."""
    return F.concat_ws("\t", *(_encode_field(value.cast("string")) for value in values))


def _decode_field(field: Column) -> Column:
    def unescape_control_chars(segment: Column) -> Column:
        for letter, control_char in ESCAPES.items():
            segment = F.replace(
                segment, F.lit(_BACKSLASH + letter), F.lit(control_char)
            )
        return segment

    # Split on escaped backslashes first, so the second backslash of a pair cannot start another escape sequence.
    decoded = F.array_join(
        F.transform(F.split(field, r"\\\\"), unescape_control_chars), _BACKSLASH
    )
    return F.when(~field.contains(_BACKSLASH), field).when(field != NULL_FIELD, decoded)


def _encode_field(text: Column) -> Column:
    text = F.replace(text, F.lit(_BACKSLASH), F.lit(_BACKSLASH * 2))
    for letter, control_char in ESCAPES.items():
        text = F.replace(text, F.lit(control_char), F.lit(_BACKSLASH + letter))
    return F.coalesce(text, F.lit(NULL_FIELD))
