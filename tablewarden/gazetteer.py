"""The gazetteer data model: three published tables, application-facing entities and input feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewarden.spec import Check, DatabaseSpec, Field, ForeignKey, TableSpec

# Allowed values for country.continent.
CONTINENTS = (
    "Africa",
    "Antarctica",
    "Asia",
    "Europe",
    "North America",
    "Oceania",
    "South America",
)

CONTINENT_CHECK = Check(
    "country_continent_check", "continent", f"continent IN {CONTINENTS}"
)

CITY = TableSpec(
    name="city",
    fields=(
        Field("id", "bigint", required=True),
        Field("name", "string", required=True),
        Field("country_code", "string", required=True, width=3),
        Field("district", "string", required=True),
        Field("population", "int", required=True),
    ),
    key=("id",),
    foreign_keys=(ForeignKey("country_fk", ("country_code",), "country"),),
)

COUNTRY = TableSpec(
    name="country",
    fields=(
        Field("code", "string", required=True, width=3),
        Field("name", "string", required=True),
        Field("continent", "string", required=True),
        Field("region", "string", required=True),
        Field("surface_area", "float", required=True),
        Field("indep_year", "smallint"),
        Field("population", "int", required=True),
        Field("life_expectancy", "float"),
        Field("gnp", "decimal(10,2)", comment="GNP is Gross national product"),
        Field("gnp_old", "decimal(10,2)"),
        Field("local_name", "string", required=True),
        Field("government_form", "string", required=True),
        Field("head_of_state", "string"),
        Field("capital", "bigint"),
        Field("code2", "string", required=True, width=2),
    ),
    key=("code",),
    checks=(CONTINENT_CHECK,),
    foreign_keys=(ForeignKey("country_capital_fkey", ("capital",), "city"),),
)

COUNTRY_LANGUAGE = TableSpec(
    name="country_language",
    fields=(
        Field("country_code", "string", required=True, width=3),
        Field("language", "string", required=True),
        Field("is_official", "boolean", required=True),
        Field("percentage", "float", required=True),
    ),
    key=("country_code", "language"),
    foreign_keys=(
        ForeignKey("country_language_country_code_fkey", ("country_code",), "country"),
    ),
)

GAZETTEER = DatabaseSpec((CITY, COUNTRY, COUNTRY_LANGUAGE))

# Country schema used by the API and its clients.
API_COUNTRY = TableSpec(
    name="country",
    fields=(
        Field("code", "string"),
        Field("code2", "string"),
        Field("name", "string"),
        Field("continent", "string"),
        Field("population", "bigint"),
    ),
    key=("code",),
)

# Country schema used by console tools.
CONSOLE_COUNTRY = TableSpec(
    name="country",
    fields=tuple(field for field in API_COUNTRY.fields if field.name != "code2"),
    key=("code",),
)

# Unit suffix for each table's row count label.
COUNT_UNITS = {"country": "pays", "city": "villes", "country_language": "langues"}

# Maps each published table to the staging table that holds its incoming rows, by load.
STAGED_NAMES = {
    "city": "staged_city",
    "country": "staged_country",
    "country_language": "staged_language",
}

# Each caller writes its own city and country change logs. Change and batch ids are unique across callers.
CITY_LOGS = ("city_changes", "city_moves")
COUNTRY_LOGS = ("country_changes", "country_closures")

_CHANGE = "made_at timestamp_ntz, received_at timestamp_ntz, op string"

SCHEMAS = {
    **{table.name: table.ddl for table in GAZETTEER},
    **{
        STAGED_NAMES[table.name]: f"row_id bigint, load_id bigint, {table.ddl}"
        for table in GAZETTEER
    },
    "dump_lines": "dump_id bigint, line_no bigint, raw binary",
    **dict.fromkeys(
        CITY_LOGS, f"change_id bigint, batch_id bigint, {_CHANGE}, {CITY.ddl}"
    ),
    **dict.fromkeys(COUNTRY_LOGS, f"change_id bigint, {_CHANGE}, {API_COUNTRY.ddl}"),
    "city_lookups": "request_id bigint, asked_at timestamp_ntz, id bigint",
    "api_responses": "response_id bigint, fetched_at timestamp_ntz, body string",
}


@dataclass(frozen=True)
class DataFolder:
    """A folder that stores each table in `SCHEMAS` as `<name>.parquet`, either a file or a directory."""

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def published(self) -> dict[str, DataFrame]:
        """Return the three published tables, keyed by name."""
        return {name: self.read(name) for name in GAZETTEER.names}

    def staged(self) -> dict[str, DataFrame]:
        """Return the three staging tables, keyed by target table name."""
        return {
            name: self.read(staged_name) for name, staged_name in STAGED_NAMES.items()
        }
