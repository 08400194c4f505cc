"""Strict parsing of strings that are expected to contain a JSON array of objects.

On its own, `from_json` parses `5` and `"5"` as the same string, accepts a single object as an array, and ignores
anything after the first value. Two preprocessing steps make it strict without leaving the JVM:

* every string, including member names, is prefixed with a tag that distinguishes it from other types after parsing;
* the input is wrapped in an outer array that ends with an untagged sentinel member. The sentinel appears in the second
  element only if the input is exactly one value. The input cannot forge it, since all of its member names are tagged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewarden.functions.conform import try_cast_text
from tablewarden.functions.logic import let
from tablewarden.spec import Field

_STRING_TAG = "s"
_END_MARKER = "end"
_STRING_PATTERN = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'

# Spark continues parsing after some syntax errors, and this column is the only way to detect them.
_CORRUPT_RECORD_COLUMN = "malformed"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_objects(text: Column, fields: Sequence[Field] | None = None) -> Column:
    """Parse `text`, returning null unless it is a single well-formed JSON array containing only objects.

    If `fields` is given, only those members are kept; read them with `get_member`. Otherwise all members are kept;
    read them with `get_members`.
    """
    if fields is None:
        object_type = "map<string, string>"
    else:
        names = [*(_STRING_TAG + field.name for field in fields), _END_MARKER]
        object_type = f"struct<{', '.join(f'`{name}`: string' for name in names)}>"
    schema = f"outer array<array<{object_type}>>, {_CORRUPT_RECORD_COLUMN} string"
    tagged = F.regexp_replace(text, _STRING_PATTERN, f'"{_STRING_TAG}$1')
    wrapped = F.concat(
        F.lit('{"outer":['), tagged, F.lit(f',[{{"{_END_MARKER}":""}}]]}}')
    )

    def unwrap(parsed: Column) -> Column:
        objects = F.get(parsed["outer"], 0)
        trailer = F.get(parsed["outer"], 1)
        is_single_value = (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & F.get(trailer, 0)[_END_MARKER].isNotNull()
        )
        return F.when(is_single_value & F.forall(objects, F.isnotnull), objects)

    return let(F.from_json(wrapped, schema, _OPTIONS), unwrap)


def get_member(parsed_object: Column, field: Field) -> Column:
    """Return the field's value from a parsed object, or null if it is missing, null or of the wrong JSON type."""
    return cast_token(parsed_object[_STRING_TAG + field.name], field).alias(field.name)


def get_members(parsed_object: Column) -> Column:
    """Return an object's top-level members as `(name, token)` pairs, keeping the last occurrence of each name."""
    names = F.map_keys(parsed_object)
    entries = F.map_entries(parsed_object)

    def is_last(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(names, index + 2, F.size(names)), entry["key"])

    deduped = F.when(
        F.size(F.array_distinct(names)) == F.size(names), entries
    ).otherwise(F.filter(entries, is_last))
    return F.transform(
        deduped,
        lambda entry: F.struct(
            _untag(entry["key"]).alias("name"), entry["value"].alias("token")
        ),
    )


def cast_token(token: Column, field: Field) -> Column:
    """Cast a token from `get_members` to the field's type, returning null if its JSON type is incompatible."""
    if field.type == "string":
        return F.when(token.startswith(_STRING_TAG), _untag(token))
    return try_cast_text(token, field)


def _untag(text: Column) -> Column:
    return F.substr(text, F.lit(len(_STRING_TAG) + 1))
