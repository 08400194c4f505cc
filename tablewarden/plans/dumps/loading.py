"""Load dumps atomically. A dump is published if it is complete and meets all constraints, and rejected otherwise."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.display import FLAG_URL, build_card_columns, format_count
from tablewarden.gazetteer import API_COUNTRY, COUNT_UNITS, GAZETTEER
from tablewarden.operators.dump_rows import judge_pending_dumps
from tablewarden.operators.frames import union_all
from tablewarden.operators.gate import LEDGER
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.keyed import project_to_entity
from tablewarden.operators.sketches import COLUMN_STATISTICS, summarize_columns
from tablewarden.plans.dumps.inspection import read_dump_lines
from tablewarden.plans.output import open_output_store
from tablewarden.sources.json_files import export_json
from tablewarden.sources.store import StagedVersion, Store
from tablewarden.spec import DatabaseSpec

STATISTICS = "statistics"
ROW_COUNTS = "row_counts"

# Store metadata key for the number of parts per table already included in the statistics.
_SUMMARIZED_PARTS = "summarized_parts"


def stage_dump_batches(
    lines: DataFrame, store_dir: str, database: DatabaseSpec, waves: int
) -> Iterator[StagedVersion]:
    """Validate and stage new or corrected dumps in batches. Commit each staged version before requesting the next."""
    for batch_index in range(waves):
        store = Store.open(lines.sparkSession, store_dir)
        batch_lines = (
            lines
            if waves == 1
            else lines.where(F.pmod(F.xxhash64("dump_id"), waves) == batch_index)
        )
        if validated := judge_pending_dumps(batch_lines, store, database):
            yield validated.stage(store, database)


def publish_dumps(
    lines: DataFrame, store: Store, database: DatabaseSpec = GAZETTEER, waves: int = 1
) -> Store:
    """Append new valid dumps to the store's tables, and record the status of each new or corrected dump in the ledger.

    Dumps are split into `waves` batches that commit separately, so an interrupted run loses at most one batch of work.
    """
    for staged in stage_dump_batches(lines, store.folder, database, waves):
        store = staged.commit()
    return store


def refresh_statistics(store: Store, database: DatabaseSpec = GAZETTEER) -> Store:
    """Incrementally update column `statistics` and per-dump `row_counts`, reading only newly appended parts."""
    offsets = store.notes.get(_SUMMARIZED_PARTS, dict.fromkeys(database.names, 0))
    n_parts = {name: len(store.paths(name)) for name in database.names}
    new_data = {
        name: store.read(name, slice(offsets[name], None))
        for name in n_parts
        if n_parts[name] > offsets[name]
    }
    if not new_data:
        return store
    summaries = summarize_columns(
        {name: df.drop("dump_id") for name, df in new_data.items()}
    )
    row_sources = union_all(
        df.select("dump_id", F.lit(name).alias("table_name"))
        for name, df in new_data.items()
    )
    return store.publish(
        append={
            COLUMN_STATISTICS.updates: summaries,
            ROW_COUNTS: row_sources.groupBy("dump_id", "table_name").count(),
        },
        views={STATISTICS: COLUMN_STATISTICS},
        notes={_SUMMARIZED_PARTS: n_parts},
    )


def load_dumps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dumps: str | None = None,
    waves: int = 1,
) -> DataFrame:
    """Load each dump atomically into the three typed tables, and return its status and published row counts."""
    lines = read_dump_lines(spark, data_dir, dumps)
    store = refresh_statistics(
        publish_dumps(lines, open_output_store(spark, output), waves=waves)
    )
    count_cols = {
        "n_city": "city",
        "n_country": "country",
        "n_language": "country_language",
    }
    counts = (
        store.read(ROW_COUNTS)
        .groupBy("dump_id")
        .agg(
            *(
                F.sum(F.when(F.col("table_name") == name, F.col("count"))).alias(column)
                for column, name in count_cols.items()
            )
        )
    )
    return (
        store.read(LEDGER).join(counts, "dump_id", "left").fillna(0, list(count_cols))
    )


def load_dumps_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dumps: str | None = None,
) -> DataFrame:
    """Simulate crash recovery: interrupt a load, resume it, rerun it, and return the published cities.

    The first run commits one batch and stages the next without committing it. Runs share state only through the output
    directory. Each valid dump is published exactly once, even if the directory already contains a completed load.
    """
    lines = read_dump_lines(spark, data_dir, dumps)
    store_dir = open_output_store(spark, output).folder
    # Assign the last dump to the second batch so there is always a batch to interrupt.
    last_id = lines.agg(F.max("dump_id")).first()[0]
    in_first_batch = (F.pmod(F.xxhash64("dump_id"), 2) == 0) & (
        F.col("dump_id") != F.lit(last_id)
    )
    publish_dumps(lines.where(in_first_batch), Store.open(spark, store_dir))
    next(stage_dump_batches(lines, store_dir, GAZETTEER, waves=1), None)

    publish_dumps(lines, Store.open(spark, store_dir))
    return publish_dumps(lines, Store.open(spark, store_dir)).read("city")


def dumps_to_cards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dumps: str | None = None,
    flag_url: str = FLAG_URL,
) -> DataFrame:
    """Run the end-to-end pipeline: load the dumps, export their countries as JSON, and render cards from the export."""
    store = publish_dumps(
        read_dump_lines(spark, data_dir, dumps), open_output_store(spark, output)
    )
    entities = project_to_entity(store.read("country"), API_COUNTRY, keep=["dump_id"])
    exported = export_json(store, "country_json", entities).read("country_json")
    counts = entities.groupBy("dump_id").agg(
        format_count(F.count("*"), COUNT_UNITS["country"]).alias("count_label")
    )
    cards = exported.select("dump_id", "code", *build_card_columns(flag_url))
    return lookup_join(cards, counts, ["dump_id"], spread_by=["code"])
