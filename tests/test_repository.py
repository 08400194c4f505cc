"""Test on synthetic data that a repository commits changes only when all constraints are satisfied."""

import pytest

from tablewarden import Repository, RuleViolationError, Store
from tablewarden.gazetteer import API_COUNTRY, CITY, GAZETTEER, DataFolder
from tablewarden.operators.keyed import ReferencedKeyError
from tests.comparing import collect_sorted
from tests.made_up import city, country, write_tables


@pytest.fixture
def folder(spark, store, tmp_path):
    tables = {
        "country": [country("AAA", capital=1), country("BB ")],
        "city": [city(1), city(2), city(3)],
    }
    return store.publish(
        DataFolder(spark, write_tables(tables, tmp_path)).published()
    ).folder


def test_reads_use_entity_mapping(spark, folder):
    country_repo = Repository(spark, folder, GAZETTEER, API_COUNTRY)
    assert country_repo.count() == 2
    assert collect_sorted(country_repo.find_by_id("AAA")) == [
        ("AAA", "AA", "Aland", "Asia", 9)
    ]
    assert not country_repo.exists_by_id("aaa")
    ids_df = spark.createDataFrame(
        [("AAA",), ("AAA",), ("ZZZ",), (None,)], "code string"
    )
    assert country_repo.find_all_by_id(ids_df).count() == 1


def test_save_pads_codes_and_preserves_unmapped_columns(spark, folder):
    entity_df = spark.createDataFrame(
        [("BB", "B", "Beland", "Europe", 5)], API_COUNTRY.ddl
    )
    saved_df = (
        Repository(spark, folder, GAZETTEER, API_COUNTRY)
        .save_all(entity_df)
        .read("country")
        .orderBy("code")
    )
    updated_row = country(
        "BB ", code2="B ", name="Beland", continent="Europe", population=5
    )
    assert [row.asDict() for row in saved_df.collect()] == [
        country("AAA", capital=1),
        updated_row,
    ]


@pytest.mark.parametrize(
    ("rows", "violations"),
    [
        ([city(4, "ZZZ")], {"country_fk": 1}),
        ([city(2), city(2, name="Other")], {"city_pkey": 2}),
        (
            [city(4, "LONG"), city(5, name=None), city(6)],
            {"too_wide": 1, "null_value": 1},
        ),
    ],
)
def test_rejected_save_leaves_store_unchanged(spark, folder, rows, violations):
    with pytest.raises(RuleViolationError) as exc_info:
        Repository(spark, folder, GAZETTEER, CITY).save_all(
            spark.createDataFrame(rows, CITY.ddl)
        )
    assert exc_info.value.violations == violations
    assert Store.open(spark, folder).version == 1


def test_city_referenced_as_capital_cannot_be_deleted(spark, folder):
    city_repo = Repository(spark, folder, GAZETTEER, CITY)
    city_repo.delete_by_id(2)
    city_repo.delete_all(spark.range(3, 9))
    with pytest.raises(ReferencedKeyError):
        city_repo.delete_by_id(1)
    with pytest.raises(RuleViolationError, match="country_capital_fkey: 1"):
        city_repo.delete_all()
    assert collect_sorted(city_repo.find_all().select("id")) == [(1,)]
