"""Streaming jobs for dumps and staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.gazetteer import CITY, GAZETTEER, DataFolder
from tablewarden.operators.dump_rows import judge_pending_dumps
from tablewarden.operators.frames import explode_records, make_struct
from tablewarden.operators.gate import LEDGER, ledger_view
from tablewarden.operators.ordering import top_n_per_group
from tablewarden.sources.store import MergedView, Store, latest_by, sums
from tablewarden.streaming.runner import (
    LiveTable,
    StreamJob,
    backfill,
    deduplicate_stream,
)
from tablewarden.workspace import materialize

_DUMPED_CITIES = MergedView(
    "city_updates",
    CITY.key,
    latest_by(["dump_id"], CITY.value_columns) | sums("n_dumps"),
)

_OCCURRENCE_COUNTS = ("n_rows", "n_variants", "n_loads")

# Keep each id's first row and first conflicting row. Storing two rows per part bounds the size of the array to sort.
_OCCURRENCES_SQL = "sort_array(flatten(collect_list(earliest)))"
_CONFLICTING_OCCURRENCES_SQL = f"filter({_OCCURRENCES_SQL}, sighting -> sighting.variant <> get({_OCCURRENCES_SQL}, 0).variant)"
_CONFLICTS = MergedView(
    "sightings",
    CITY.key,
    {
        **sums(*_OCCURRENCE_COUNTS),
        "earliest": f"array_compact(array(get({_OCCURRENCES_SQL}, 0), get({_CONFLICTING_OCCURRENCES_SQL}, 0)))",
    },
    condition="n_variants > 1",
    columns=[
        "id",
        *_OCCURRENCE_COUNTS,
        "earliest[0].row_id AS first_row_id",
        "earliest[1].row_id AS conflict_row_id",
    ],
)


class DumpedCities(StreamJob):
    """Validates each dump on arrival and upserts the cities from valid dumps, with later dumps taking precedence.

    A dump must arrive atomically: as one file, or as one folder moved into the inbox. The ledger records the status of
    every dump, so one that is redelivered in a later batch is skipped, unless it was rejected and has been corrected.
    """

    source = "dump_lines"
    tables = (
        LiveTable("city", _DUMPED_CITIES),
        LiveTable(LEDGER, ledger_view("dump_id", ["status"])),
    )
    needs_whole_deliveries = True

    def updates(self, batch_df: DataFrame, store: Store) -> dict[str, DataFrame]:
        if not (validation := judge_pending_dumps(batch_df, store, GAZETTEER)):
            return {}
        cities_df = validation.admitted_rows(CITY).select(
            *CITY.columns, "dump_id", F.lit(1).alias("n_dumps")
        )
        return {
            "city": _DUMPED_CITIES.merge(cities_df),
            LEDGER: validation.ledger_entries(store),
        }


class KeyConflicts(StreamJob):
    """Maintains a fixed-size summary per city id for detecting conflicting deliveries.

    In addition to every row, the stream emits each (id, variant) and (id, load_id) pair on its first occurrence. This
    makes distinct counts additive, and the state holds one small entry per pair instead of a growing entry per id.
    """

    source = "staged_city"
    tables = (LiveTable("conflicts", _CONFLICTS),)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        keyed_df = stream_df.where(F.isnotnull("id"))
        variant = F.struct(*CITY.value_columns)
        row_facts_df = keyed_df.select(
            "id", F.lit("n_rows").alias("counts_in"), "row_id", variant.alias("variant")
        )
        variant_fact = make_struct(
            counts_in="n_variants", variant=variant, load_id=None
        )
        load_fact = make_struct(
            counts_in="n_loads", variant=None, load_id=F.col("load_id")
        )
        distinct_facts_df = deduplicate_stream(
            keyed_df.select("id", explode_records([variant_fact, load_fact]))
        )
        return row_facts_df.unionByName(
            distinct_facts_df.select("id", "counts_in"), allowMissingColumns=True
        )

    def updates(self, batch_df: DataFrame, store: Store) -> dict[str, DataFrame]:
        facts_df = materialize(batch_df)
        counts_df = facts_df.groupBy("id").agg(
            *(
                F.count_if(F.col("counts_in") == name).alias(name)
                for name in _OCCURRENCE_COUNTS
            )
        )
        variant_df = (
            facts_df.where(F.isnotnull("row_id"))
            .groupBy("id", "variant")
            .agg(F.min("row_id").alias("row_id"))
        )
        earliest_df = (
            top_n_per_group(variant_df, ["id"], [F.asc("row_id")], 2)
            .groupBy("id")
            .agg(
                F.sort_array(F.collect_list(F.struct("row_id", "variant"))).alias(
                    "earliest"
                )
            )
        )
        return {"conflicts": counts_df.join(earliest_df, "id")}


def stream_dump_loads(
    spark: SparkSession, data_dir: str, output: str | None = None, arrivals: int = 3
) -> DataFrame:
    """Validate and stream dumps into one city table, taking each id from the latest valid dump that contains it."""
    return backfill(
        DumpedCities(),
        DataFolder(spark, data_dir),
        output,
        arrivals,
        arrive_together=["dump_id"],
    )


def stream_key_conflicts(
    spark: SparkSession, data_dir: str, output: str | None = None, arrivals: int = 3
) -> DataFrame:
    """Stream the staged cities and return the ids that have conflicting values within or across loads."""
    return backfill(
        KeyConflicts(),
        DataFolder(spark, data_dir),
        output,
        arrivals,
        arrive_together=["row_id"],
    )
