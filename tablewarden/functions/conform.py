"""Strict casting of text to declared types, ranges and widths.

Spark's casts are more lenient than a database load: they accept `yes` as a boolean, `1f` and `NaN` as floats, and
tabs as padding. The format is therefore validated first, and the cast only checks the range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewarden.spec import FLOAT_TYPES, INTEGER_TYPES, Field

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]*+)?(?:[eE]{_INTEGER_PATTERN})?"

# A decimal has at most 38 digits, so any number outside these magnitudes either rounds to zero or overflows.
_SMALLEST_DECIMAL, _LARGEST_DECIMAL = 1e-40, 1e40


def try_cast_text(text: Column, field: Field) -> Column:
    """Cast `text` to the field's type, returning null if it is null, malformed, out of range or too long."""
    if field.type == "string":
        return (
            text
            if field.width is None
            else F.when(~too_wide(text, field.width), F.rpad(text, field.width, " "))
        )
    if field.type == "boolean":
        return F.when(_matches_pattern(text, "(?i:t|true)"), True).when(
            _matches_pattern(text, "(?i:f|false)"), False
        )
    if field.type in INTEGER_TYPES:
        return F.when(
            _matches_pattern(text, _INTEGER_PATTERN), text.try_cast(field.type)
        )
    if field.type in FLOAT_TYPES:
        return F.when(
            _matches_pattern(text, _NUMBER_PATTERN),
            finite_or_null(text.try_cast(field.type)),
        )
    if field.type.startswith("decimal"):
        return F.when(
            _matches_pattern(text, _NUMBER_PATTERN), _to_decimal(text, field.type)
        )
    return text.try_cast(field.type)


def try_cast_value(value: Column, source_type: str, field: Field) -> Column:
    """Like `try_cast_text`, for any source type. Integer truncation and overflow to infinity return null."""
    if "string" in (source_type, field.type):
        return try_cast_text(value.cast("string"), field)
    if source_type == field.type:
        return value
    converted = value.try_cast(field.type)
    if field.type in INTEGER_TYPES:
        return F.when(converted.try_cast(source_type) == value, converted)
    if source_type == "double" and field.type == "float":
        return F.when(
            finite_or_null(value).isNull() | finite_or_null(converted).isNotNull(),
            converted,
        )
    return converted


def too_wide(text: Column, width: int) -> Column:
    """Check whether `text` has more than `width` code points, ignoring trailing spaces."""
    return F.length(F.rtrim(text)) > width


def is_out_of_range(number: Column, type_name: str) -> Column:
    """Check whether `number` is out of range for the narrower type `type_name`."""
    return number.isNotNull() & number.try_cast(type_name).isNull()


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+{pattern} *+\z")


def _to_decimal(text: Column, type_name: str) -> Column:
    # Handle extreme exponents as doubles: the decimal cast would reject 0e99 and take minutes on 1e-99999999.
    magnitude = F.abs(text.try_cast("double"))
    return (
        F.when(magnitude < _SMALLEST_DECIMAL, "0")
        .when(magnitude < _LARGEST_DECIMAL, text)
        .try_cast(type_name)
    )
