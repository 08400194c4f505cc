"""Format values for display. Nulls render as empty strings, so display text is never null."""

from __future__ import annotations

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewarden.spec import TableSpec

FLAG_URL = "http://flags.example/{code2}/flat/64.png"


def render_template(template: str) -> Column:
    """Replace each `{column}` placeholder with that column's value, without escaping or formatting it."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if column:
            parts.append(F.col(column).cast("string"))
    return F.concat_ws("", *parts)


def format_count(count: Column, unit: str) -> Column:
    """Format a count as plain digits followed by its unit, such as `12 pays`."""
    return F.concat(count.cast("string"), F.lit(f" {unit}"))


def build_card_columns(flag_url: str = FLAG_URL) -> list[Column]:
    """Build the four string columns of a country card. `flag_url` is a template that can reference country fields."""
    templates = {
        "flag_url": flag_url,
        "title": "{name}",
        "subtitle": "{continent}",
        "population_label": "{population} habs",
    }
    return [
        render_template(template).alias(name) for name, template in templates.items()
    ]


def concat_with_commas(columns: Sequence[str]) -> Column:
    return F.concat_ws(",", *(F.col(column).cast("string") for column in columns))


def format_key_columns(
    table: TableSpec, n_columns: int = 2, filler: str | None = None
) -> list[Column]:
    """Return the key as string columns `key_1` to `key_<n_columns>`, so different tables can share a report schema."""
    values = [*map(F.col, table.key), *[F.lit(filler)] * (n_columns - len(table.key))]
    return [
        value.cast("string").alias(f"key_{position}")
        for position, value in enumerate(values, start=1)
    ]
