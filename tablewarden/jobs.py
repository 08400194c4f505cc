"""Registry of built-in jobs, and the reference SQL that defines their expected results.

The SQL uses the DuckDB dialect and shares no code with the jobs, so it serves as an independent check on them. It
references the input tables by name.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tablewarden.plans.api import exports, responses
from tablewarden.plans.changes import applying, history, transactions
from tablewarden.plans.dumps import backup, inspection, loading, promotion, writing
from tablewarden.plans.entities import deleting, reading, saving
from tablewarden.plans.quality import imputation, spellings
from tablewarden.plans.staging import checks, own_tables, publishing, review
from tablewarden.plans.statistics import approximate, exact
from tablewarden.plans.storage import database, extracts, named_tables
from tablewarden.streaming import changes, clients, deliveries

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        inspection.split_dump,
        inspection.dump_block_inventory,
        inspection.transcode_dump,
        inspection.read_copy_cities,
        inspection.read_copy_languages,
        inspection.conform_country_types,
        inspection.quarantine_dump_lines,
        inspection.dump_key_violations,
        loading.load_dumps,
        loading.load_dumps_restart,
        loading.dumps_to_cards,
        promotion.promote_dumps,
        backup.backup_and_restore,
        writing.write_dump,
        writing.verify_dump,
        checks.check_not_null,
        checks.check_continent,
        checks.check_primary_keys,
        checks.check_foreign_keys,
        checks.validate_published_tables,
        publishing.publish_staged_loads,
        publishing.prune_loads_to_valid,
        own_tables.validate_order_tables,
        review.profile_loads,
        review.load_drift,
        review.population_outliers,
        review.audit_country_facts,
        review.diff_loads,
        reading.list_countries,
        reading.project_country_entities,
        reading.count_entities,
        reading.find_city_by_id,
        reading.cities_exist_by_id,
        reading.find_cities_by_ids,
        saving.save_countries,
        saving.upsert_staged_cities,
        deleting.delete_city_by_id,
        deleting.delete_cities,
        deleting.delete_all_rows,
        deleting.check_delete_blockers,
        deleting.cascade_delete_plan,
        applying.apply_city_changes,
        applying.commit_change_batches,
        history.city_change_outcomes,
        history.city_history,
        history.country_history,
        history.lookups_as_of,
        history.daily_country_totals,
        transactions.replay_transactions,
        transactions.country_removals,
        exports.export_countries_json,
        exports.export_rows_json,
        exports.export_city_arrays,
        exports.country_documents,
        responses.read_api_responses,
        responses.render_country_cards,
        responses.audit_response_fields,
        responses.reconcile_responses,
        exact.analyze_tables,
        exact.most_common_values,
        exact.histogram_bounds,
        exact.candidate_keys,
        exact.foreign_key_candidates,
        exact.table_fingerprints,
        exact.continent_rollup,
        exact.language_speakers,
        approximate.approx_distinct_counts,
        approximate.approx_histogram_bounds,
        approximate.approx_common_values,
        approximate.sample_cities,
        approximate.approx_id_filter,
        approximate.approx_changed_cities,
        spellings.duplicate_city_clusters,
        spellings.repair_damaged_text,
        imputation.impute_city_population,
        imputation.suggest_country_codes,
        imputation.impute_life_expectancy,
        named_tables.create_typed_tables,
        database.seed_database,
        database.dumps_to_database,
        extracts.extract_closed_subsets,
        changes.stream_city_changes,
        changes.stream_change_quarantine,
        changes.stream_change_counts,
        deliveries.stream_dump_loads,
        deliveries.stream_key_conflicts,
        clients.stream_latest_cards,
        clients.stream_lookup_answers,
    )
}

_INCLUDE = re.compile(r"^-- include (\S+)$", re.MULTILINE)


def sql_for(job: Job) -> str | None:
    """Read `<job name>.sql` next to the job's module, or return None if the result cannot be expressed in SQL."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _resolve_includes(path) if path.exists() else None


def _resolve_includes(path: Path) -> str:
    """Read a SQL file, recursively expanding `-- include <file>` lines. Paths are relative to the package root."""
    sql = path.read_text(encoding="utf-8")
    return _INCLUDE.sub(
        lambda match: _resolve_includes(Path(__file__).parent / match[1]), sql
    )
