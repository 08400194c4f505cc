"""Test that table and database specs are validated on construction."""

import pytest

from tablewarden import Check, DatabaseSpec, Field, ForeignKey, TableSpec
from tablewarden.gazetteer import GAZETTEER

FIELDS = (Field("id", "int"), Field("owner", "int"))


@pytest.mark.parametrize(
    "arguments",
    [
        {"fields": FIELDS, "key": ()},
        {"fields": FIELDS, "key": ("number",)},
        {"fields": FIELDS * 2, "key": ("id",)},
        {
            "fields": FIELDS,
            "key": ("id",),
            "checks": (Check("positive", "size", "size > 0"),),
        },
    ],
)
def test_invalid_table_spec_is_rejected(arguments):
    with pytest.raises(ValueError):
        TableSpec("pet", **arguments)


@pytest.mark.parametrize(
    "key",
    [ForeignKey("fk", ("owner",), "person"), ForeignKey("fk", ("id", "owner"), "pet")],
)
def test_foreign_key_must_match_declared_primary_key(key):
    with pytest.raises(ValueError):
        DatabaseSpec((TableSpec("pet", FIELDS, ("id",), foreign_keys=(key,)),))


def test_city_and_country_tables_reference_each_other():
    assert [table.name for table, _ in GAZETTEER.referrers("country")] == [
        "city",
        "country_language",
    ]
    assert [table.name for table, _ in GAZETTEER.referrers("city")] == ["country"]
    assert sum(len(table.required_columns) for table in GAZETTEER) == 18
