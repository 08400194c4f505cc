"""Decode the raw bytes of a dump and measure data loss from earlier encoding conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"

# The Unicode replacement character, which decoders substitute for invalid input.
REPLACEMENT_CHAR = "\ufffd"


def decode(raw: Column, encoding: Column) -> Column:
    """Decode bytes as `LATIN1` or `UTF8`, returning null for invalid bytes instead of failing the job."""
    return F.when(encoding == LATIN1, F.decode(raw, LATIN1)).otherwise(
        F.try_validate_utf8(raw.cast("string"))
    )


def count_occurrences(value: Column, substring: str) -> Column:
    """Count occurrences of the UTF-8 bytes of `substring` in a string or binary value, even if it is invalid UTF-8."""
    stripped = F.replace(value.cast("string"), F.lit(substring), F.lit(""))
    return (
        (F.octet_length(value) - F.octet_length(stripped)) / len(substring.encode())
    ).cast("int")
