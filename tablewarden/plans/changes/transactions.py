"""Replay the city and country change logs together, enforcing all constraints at every step.

Each batch of city changes is one transaction, timestamped by its last change. Each country change is a separate
transaction. City batches come first when timestamps tie. Deleting a row that does not exist is a no-op.

The result is computed in parallel but is equivalent to serial execution. Languages never change, and a saved country
entity lacks required columns, so it can update a country but never insert one. Only two kinds of event can therefore
affect the validity of later city batches:

* a country is deleted, after which cities cannot reference it and its capital can be deleted;
* a capital missing from the city table is inserted, after which it can no longer be deleted.

Most batches are *independent* of these events and are validated once. The rest are *contested* and are resolved by
fixed-point iteration: validate them all against the current event positions, then recompute the positions from the
committed batches, until the result converges. An event depends only on earlier transactions, so each iteration corrects
at least the earliest incorrect position. Further iterations are needed only when events depend on each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.display import format_key_columns
from tablewarden.gazetteer import (
    API_COUNTRY,
    CITY,
    CITY_LOGS,
    COUNTRY,
    COUNTRY_LOGS,
    GAZETTEER,
    DataFolder,
)
from tablewarden.operators import change_log, keyed
from tablewarden.operators.change_log import is_delete, is_save
from tablewarden.operators.constraints import storage_rejection_reason
from tablewarden.operators.frames import Frames, explode_records, make_struct, union_all
from tablewarden.operators.joins import lookup_join, mark_matches
from tablewarden.operators.ordering import (
    OrderedGroups,
    last_before,
    latest_per_key,
    sum_before,
)
from tablewarden.plans.changes.applying import reject_invalid_batches
from tablewarden.plans.output import QUARANTINE, open_output_store
from tablewarden.sources.json_files import KEEP_NULLS
from tablewarden.sources.store import Store
from tablewarden.workspace import materialize, release

_CITY_LOG, _COUNTRY_LOG = 0, 1
_CITY_ORDER = ["moment", *change_log.CHANGE_ORDER]


def replay_logs(
    tables: Frames, city_changes: DataFrame, country_changes: DataFrame, store: Store
) -> Store:
    """Publish the final state of the three tables, and write each log's rejected changes under `quarantine/`."""
    countries, city_log, country_log = _validate_logs(
        tables, city_changes, country_changes
    )
    city = change_log.apply_changes(
        tables["city"], change_log.filter_accepted(city_log), CITY, _CITY_ORDER
    )
    return store.publish(
        {
            "city": keyed.project_to_entity(city, CITY),
            "country": _apply_country_changes(
                countries, change_log.filter_accepted(country_log)
            ),
            "country_language": tables["country_language"],
            f"{QUARANTINE}/city_changes": change_log.filter_rejected(
                city_log.select(*city_changes.columns, "refusal")
            ),
            f"{QUARANTINE}/country_changes": change_log.filter_rejected(
                country_log.drop("moment")
            ),
        }
    )


def replay_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay both change logs with database transaction semantics, and publish the three resulting tables.

    Returns one row per published row, with its table name, key and values as JSON.
    """
    data = DataFolder(spark, data_dir)
    logs = data.read("city_changes"), data.read("country_changes")
    store = replay_logs(data.published(), *logs, open_output_store(spark, output))
    return union_all(
        store.read(table.name).select(
            F.lit(table.name).alias("table_name"),
            *format_key_columns(table, filler=""),
            F.to_json(F.struct(*table.columns), KEEP_NULLS).alias("row_json"),
        )
        for table in GAZETTEER
    )


def country_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all callers' logs together, and report whether and when each country with a delete request was deleted.

    `n_blocked` counts deletes rejected because the country still had cities or languages. `n_late_saves` counts city
    saves that referenced the country after its deletion, each of which caused its entire batch to be rejected.
    """
    data = DataFolder(spark, data_dir)
    logs = (union_all(map(data.read, names)) for names in (CITY_LOGS, COUNTRY_LOGS))
    countries, city_log, country_log = _validate_logs(data.published(), *logs)
    deletes = country_log.where(is_delete()).groupBy("code")
    delete_counts = deletes.agg(
        F.count("*").alias("n_requests"), F.count("refusal").alias("n_blocked")
    )
    late_saves = (
        city_log.where("refusal = 'unknown_country'")
        .groupBy(F.col("country_code").alias("code"))
        .count()
    )
    return (
        countries.join(delete_counts, "code")
        .join(late_saves, "code", "left")
        .select(
            "code",
            "n_requests",
            "n_blocked",
            F.col("removed_at.made_at").alias("removed_at"),
            F.col("removed_at.change_id").alias("removing_change_id"),
            F.coalesce("count", F.lit(0)).alias("n_late_saves"),
        )
    )


def _event_position(log_id: int) -> Column:
    return make_struct(
        made_at=F.col("made_at"), log=log_id, change_id=F.col("change_id")
    )


def _country_exists() -> Column:
    """Return whether the country exists at the change's `moment`. The change must already be joined to its country."""
    return F.isnotnull("known") & (
        F.isnull("removed_at") | (F.col("moment") <= F.col("removed_at"))
    )


def _validate_logs(
    tables: Frames, city_changes: DataFrame, country_changes: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the countries with `removed_at` (null if never deleted), and both logs with each change's `refusal`."""
    country_log = materialize(
        country_changes.distinct().withColumn("moment", _event_position(_COUNTRY_LOG))
    )
    codes_with_languages = (
        tables["country_language"]
        .select(F.col("country_code").alias("code"))
        .distinct()
    )
    deletable_codes = materialize(
        tables["country"].select("code").join(codes_with_languages, "code", "left_anti")
    )
    deletes = lookup_join(
        country_log.where(is_delete()),
        deletable_codes,
        ["code"],
        spread_by=["change_id"],
    )
    delete_requests = materialize(deletes.select("code", "moment"))

    independent, contested = _split_city_log(city_changes, tables, delete_requests)
    countries, resolved = _resolve_contested_changes(
        tables, delete_requests, change_log.filter_accepted(independent), contested
    )
    return (
        countries,
        independent.unionByName(resolved.select(independent.columns)),
        _validate_country_log(country_log, countries),
    )


def _split_city_log(
    changes: DataFrame, tables: Frames, delete_requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the changes, add each batch's `moment`, and split them into independent and contested batches.

    Independent changes have a final `refusal`. Contested changes have two flags: `missing_capital` (the city is a
    capital missing from the city table) and `saved_it_already` (that capital was saved earlier in the same batch).
    """
    country = mark_matches(
        tables["country"], delete_requests, ["code"], "may_go", spread_by=()
    )
    parents = materialize(country.select(F.col("code").alias("country_code"), "may_go"))
    by_capital = country.where(F.isnotnull("capital")).groupBy(
        F.col("capital").alias("id")
    )
    capitals = materialize(by_capital.agg(F.bool_and("may_go").alias("may_be_freed")))
    capitals = materialize(keyed.exists_by_id(tables["city"], CITY, capitals))
    log = lookup_join(
        changes.distinct(), parents, ["country_code"], "left", spread_by=["change_id"]
    )
    log = lookup_join(log, capitals, ["id"], "left", spread_by=["change_id"])

    missing_capital = F.col("found").eqNullSafe(False)
    always_blocked = is_delete() & F.col("found") & ~F.col("may_be_freed")
    fk_violation = F.when(is_save() & F.isnull("may_go"), "unknown_country").when(
        always_blocked, "blocked"
    )
    is_contested = missing_capital | F.when(is_save(), F.col("may_go")).otherwise(
        F.col("may_be_freed")
    ).eqNullSafe(True)
    rejection_reason = F.coalesce(change_log.row_rejection_reason(CITY), fk_violation)
    validation_cols = {
        "missing_capital": missing_capital,
        "in_doubt": is_contested,
        "refusal": rejection_reason,
    }
    log = materialize(
        log.withColumns(validation_cols).select(*changes.columns, *validation_cols)
    )

    batches = log.groupBy("batch_id").agg(
        F.max(_event_position(_CITY_LOG)).alias("moment"),
        F.bool_or("in_doubt").alias("contested"),
        F.bool_or(F.isnotnull("refusal")).alias("spoiled"),
    )
    log = materialize(
        lookup_join(log, batches, ["batch_id"], spread_by=["change_id"]),
        partition_by=["contested"],
    )
    final_reason = F.coalesce(
        "refusal", F.when(F.col("spoiled"), "batch_refused")
    ).alias("refusal")
    independent = log.where("NOT contested").select(
        *changes.columns, "moment", final_reason
    )
    contested = log.where("contested")

    sort_key = F.struct(*change_log.CHANGE_ORDER)
    capital_saves = contested.where(F.col("missing_capital") & is_save()).groupBy(
        "batch_id", "id"
    )
    capital_saves = capital_saves.agg(F.min(sort_key).alias("saved"))
    contested = lookup_join(
        contested, capital_saves, ["batch_id", "id"], "left", spread_by=["change_id"]
    )
    has_prior_save = (F.col("saved") < sort_key).alias("saved_it_already")
    return independent, materialize(
        contested.select(*changes.columns, "moment", "missing_capital", has_prior_save)
    )


def _resolve_contested_changes(
    tables: Frames,
    delete_requests: DataFrame,
    committed: DataFrame,
    contested: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Iterate to a fixed point and return the countries with `removed_at` and the contested changes with `refusal`.

    Independent changes are not rescanned during iteration.
    """
    base_assignments = _committed_assignments(
        delete_requests, tables["city"], committed, contested
    )

    def validate_contested(
        accepted: DataFrame, removals: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        countries = materialize(
            tables["country"].join(removals.toDF("code", "removed_at"), "code", "left")
        )
        return countries, materialize(
            _validate_city_log(contested, countries, accepted)
        )

    countries, validated = validate_contested(
        contested.where(F.lit(False)), delete_requests.where(F.lit(False))
    )
    while True:
        previous, accepted = (countries, validated), change_log.filter_accepted(
            validated
        )
        countries, validated = validate_contested(
            accepted,
            _find_first_allowed_deletes(
                delete_requests,
                union_all([base_assignments, _country_assignments(accepted)]),
            ),
        )
        accepted_counts = (
            accepted.union(change_log.filter_accepted(validated))
            .groupBy("change_id")
            .count()
        )
        converged = accepted_counts.where("count = 1").isEmpty()
        release(*previous)
        if converged:
            return countries, validated


def _validate_city_log(
    log: DataFrame, countries: DataFrame, committed: DataFrame
) -> DataFrame:
    """Add each change's `refusal`, assuming countries are deleted at `removed_at` and `committed` changes succeed."""
    parents = countries.select(
        F.col("code").alias("country_code"), F.lit(True).alias("known"), "removed_at"
    )
    capital_periods = countries.select(
        F.col("capital").alias("id"),
        F.isnull("removed_at").alias("always_capital"),
        F.col("removed_at").alias("until"),
    )
    capital_saves = committed.where(F.col("missing_capital") & is_save()).select(
        "id", F.col("moment").alias("founded")
    )
    capitals = (
        union_all([capital_periods, capital_saves])
        .groupBy("id")
        .agg(
            F.bool_or("always_capital").alias("always_capital"),
            F.max("until").alias("capital_until"),
            F.min("founded").alias("founded"),
        )
    )
    joined = lookup_join(
        log, parents, ["country_code"], "left", spread_by=["change_id"]
    )
    joined = lookup_join(joined, capitals, ["id"], "left", spread_by=["change_id"])
    city_exists = (
        ~F.col("missing_capital")
        | F.col("saved_it_already")
        | (F.col("founded") < F.col("moment"))
    )
    is_capital = city_exists & (
        F.col("always_capital") | (F.col("moment") < F.col("capital_until"))
    )
    rejection_reason = F.coalesce(
        change_log.row_rejection_reason(CITY),
        F.when(is_save() & ~_country_exists(), "unknown_country").when(
            is_delete() & is_capital, "blocked"
        ),
    )
    return reject_invalid_batches(
        joined.select(*log.columns, rejection_reason.alias("refusal"))
    )


def _country_assignments(changes: DataFrame) -> DataFrame:
    """Return the city's country `code` after each change, or null after a delete."""
    return changes.select(
        "id", *_CITY_ORDER, F.when(is_save(), F.col("country_code")).alias("code")
    )


def _committed_assignments(
    delete_requests: DataFrame,
    city: DataFrame,
    committed: DataFrame,
    contested: DataFrame,
) -> DataFrame:
    """Return the initial and committed assignments of cities that may ever belong to a country in `delete_requests`."""
    initial = city.select("id", F.col("country_code").alias("code"))
    candidates = initial.union(_country_assignments(contested).select("id", "code"))
    affected_cities = lookup_join(
        candidates,
        delete_requests.select("code").distinct(),
        ["code"],
        "left_semi",
        spread_by=["id"],
    )
    assignments = union_all([initial, _country_assignments(committed)])
    affected_cities = materialize(affected_cities.select("id").distinct())
    return materialize(
        lookup_join(
            assignments, affected_cities, ["id"], "left_semi", spread_by=["change_id"]
        )
    )


def _find_first_allowed_deletes(
    delete_requests: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return, per country, the `moment` of the first delete request made while it has no cities."""
    transitions = (
        OrderedGroups.of(assignments, ["id"], _CITY_ORDER)
        .scan(origin=last_before(F.struct("code")))
        .rows
    )
    deltas = transitions.select(
        "moment",
        explode_records(
            [
                make_struct(code=F.col("code"), gain=1),
                make_struct(code=F.col("origin.code"), gain=-1),
            ]
        ),
    )
    events = (
        union_all([deltas.where(F.isnotnull("code")), delete_requests])
        .groupBy("code", "moment")
        .agg(F.sum("gain").alias("gain"))
    )
    running_counts = (
        OrderedGroups.of(events, ["code"], ["moment"])
        .scan(n_cities=sum_before(F.col("gain")))
        .rows
    )
    allowed_deletes = running_counts.where(
        (F.col("moment.log") == _COUNTRY_LOG) & (F.col("n_cities") == 0)
    )
    return allowed_deletes.groupBy("code").agg(F.min("moment").alias("moment"))


def _validate_country_log(log: DataFrame, countries: DataFrame) -> DataFrame:
    lifetimes = countries.select("code", F.lit(True).alias("known"), "removed_at")
    joined = lookup_join(log, lifetimes, ["code"], "left", spread_by=["change_id"])
    save_error = F.coalesce(
        storage_rejection_reason(COUNTRY, API_COUNTRY.columns),
        F.when(~_country_exists(), "incomplete_row"),
    )
    delete_error = F.when(
        _country_exists() & ~F.col("moment").eqNullSafe(F.col("removed_at")), "blocked"
    )
    rejection_reason = F.coalesce(
        change_log.malformed_reason(COUNTRY),
        F.when(is_save(), save_error).otherwise(delete_error),
    )
    return joined.select(*log.columns, rejection_reason.alias("refusal"))


def _apply_country_changes(countries: DataFrame, accepted: DataFrame) -> DataFrame:
    remaining = countries.where(F.isnull("removed_at")).drop("removed_at")
    saves = latest_per_key(
        accepted.where(is_save()).select("moment", *API_COUNTRY.columns),
        ["code"],
        ["moment"],
    )
    padded = keyed.pad_to_widths(saves.drop("moment"), COUNTRY, ["code2"])
    updated = keyed.upsert(remaining, padded, COUNTRY.key).where(
        F.col("action") != "inserted"
    )
    return keyed.project_to_entity(updated, COUNTRY)
