"""JSON export jobs. Each replaces the previous export in `output` and reads its result back from the written files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablewarden.gazetteer import API_COUNTRY, CITY, DataFolder
from tablewarden.operators.frames import with_pushdown_barrier
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.keyed import project_to_entity
from tablewarden.operators.ordering import OrderedGroups, sum_before, top_n_per_group
from tablewarden.plans.output import open_output_store
from tablewarden.sources.json_files import KEEP_NULLS, export_json, read_export
from tablewarden.sources.store import Store
from tablewarden.workspace import materialize


def export_countries(countries: DataFrame, store: Store) -> DataFrame:
    """Export a country table, read from files or a database, as API entities."""
    exported = export_json(
        store, "countries", project_to_entity(countries, API_COUNTRY)
    )
    return read_export(exported, "countries", text_column="json_text")


def export_countries_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every country as a JSON object with the API's five fields."""
    return export_countries(
        DataFolder(spark, data_dir).read("country"), open_output_store(spark, output)
    )


def export_rows_json(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "staged_city",
) -> DataFrame:
    """Export a table as JSON Lines with explicit nulls, and count the total and null fields in each written object."""
    store = export_json(
        open_output_store(spark, output), table, DataFolder(spark, data_dir).read(table)
    )
    field_values = F.map_values(F.from_json("_line", "map<string, string>"))
    exported = read_export(store, table, text_column="_line").withColumn(
        "_members", field_values
    )
    n_fields = F.size("_members")
    return exported.withColumns(
        {
            "n_members": n_fields,
            "n_null_members": n_fields - F.size(F.array_compact("_members")),
        }
    ).drop("_line", "_members")


def export_city_arrays(
    spark: SparkSession, data_dir: str, output: str | None = None, page_size: int = 1000
) -> DataFrame:
    """Export each country's cities, ordered by id, as JSON arrays of up to `page_size` items for paginated reads.

    Each line of the `city_pages` text files is a top-level array. `page_index` maps each page's first id to its number.
    """
    city = DataFolder(spark, data_dir).read("city")
    by_country = OrderedGroups.of(city, ["country_code"], ["id"], few_groups=True)
    ranked = by_country.scan(n_before=sum_before(F.lit(1))).rows
    page_no = F.expr(f"n_before DIV {page_size:d} + 1").cast("int").alias("page_no")
    body = F.to_json(
        F.sort_array(F.collect_list(F.struct(*CITY.columns))), KEEP_NULLS
    ).alias("body")
    pages = materialize(
        ranked.groupBy("country_code", page_no).agg(F.min("id").alias("first_id"), body)
    )
    store = open_output_store(spark, output).publish(
        {"city_pages": pages.select("body"), "page_index": pages.drop("body")},
        file_format={"city_pages": "text"},
    )

    parsed = with_pushdown_barrier(
        store.read("city_pages"), "cities", F.from_json("body", ArrayType(city.schema))
    )
    total_population = F.aggregate(
        "cities.population", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    page_stats = {
        "n_cities": F.size("cities"),
        "first_id": F.array_min("cities.id"),
        "last_id": F.array_max("cities.id"),
        "total_population": total_population,
    }
    numbered = (
        parsed.withColumns(page_stats)
        .drop("cities")
        .join(store.read("page_index"), "first_id", "left")
    )
    return numbered.select("country_code", "page_no", *page_stats, "body")


def country_documents(
    spark: SparkSession, data_dir: str, output: str | None = None, largest: int = 10
) -> DataFrame:
    """Export one nested document per country, with its capital, top `largest` cities by population and languages."""
    tables = DataFolder(spark, data_dir).published()
    city = tables["city"].withColumnRenamed("country_code", "code")
    capitals = city.select(
        F.col("id").alias("capital"), F.col("name").alias("capital_name")
    )
    city_counts = city.groupBy("code").agg(F.count("*").alias("n_cities"))
    largest_cities = (
        top_n_per_group(city, ["code"], [F.desc("population"), F.asc("id")], largest)
        .groupBy("code")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "id")))["id"].alias(
                "largest_city_ids"
            )
        )
    )
    # Negating the percentage sorts it descending, except for NaN, which needs its own sort key to come first.
    language_sort_key = F.struct(
        ~F.col("is_official"), ~F.isnan("percentage"), -F.col("percentage"), "language"
    )
    languages = (
        tables["country_language"]
        .groupBy(F.col("country_code").alias("code"))
        .agg(
            F.sort_array(F.collect_list(language_sort_key))["language"].alias(
                "languages"
            )
        )
    )
    documents = (
        lookup_join(
            tables["country"], capitals, ["capital"], "left", spread_by=["code"]
        )
        .join(city_counts, "code", "left")
        .join(largest_cities, "code", "left")
        .join(languages, "code", "left")
        .select(
            "code",
            "name",
            "capital_name",
            F.coalesce("n_cities", F.lit(0)).alias("n_cities"),
            F.coalesce("largest_city_ids", F.array()).alias("largest_city_ids"),
            F.coalesce("languages", F.array()).alias("languages"),
        )
    )
    store = export_json(
        open_output_store(spark, output), "country_documents", documents
    )
    return read_export(store, "country_documents", text_column="document")
