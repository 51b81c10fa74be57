"""Sync time entries: run data quality checks on the batch, deduplicate it and merge it."""

from __future__ import annotations

import logging
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hourloom.entries.facts import ENTRY_KEY, get_current_facts, flatten
from hourloom.entries.lookups import Lookups
from hourloom.entries.profile import coverage_measures, profile_measures, reconcile
from hourloom.functions.times import Period, to_utc_date
from hourloom.layouts import Months
from hourloom.operators.dedupe import keep_first
from hourloom.session import run_concurrently
from hourloom.sync.merging import Merge, prepare_merge, prepare_refresh
from hourloom.sync.tables import Load, has_later_pull, remove_duplicates, staging_table
from hourloom.warehouse import Warehouse

log = logging.getLogger(__name__)

# Partition by month: a pull covers roughly the last three months and leaves older history untouched.
ENTRY_LAYOUT = Months(ENTRY_KEY)

# Prefix the loaded hours in the findings, since the raw batch profile uses the unprefixed names.
_LOADED_HOURS = {
    "billable_hours": "fact_billable_hours",
    "non_billable_hours": "fact_non_billable_hours",
}


def _log_findings(table: str, findings: dict[str, Any]) -> None:
    log.info(
        "%s: %s",
        table,
        ", ".join(f"{name}={value}" for name, value in findings.items()),
    )
    warning_templates = {
        "dropped_rows": "{dropped_rows} entries repeat an id and are dropped",
        "unmatched_people": "{unmatched_people} entries have no planner person",
        "unmatched_projects": "{unmatched_projects} entries have no planner project",
        "flagged": "the tracker sent {raw_hours:.2f}h, but {fact_hours:.2f}h are loaded",
    }
    for finding, template in warning_templates.items():
        if findings[finding]:
            log.warning("%s: %s", table, template.format(**findings))


def _prepare_write(
    warehouse: Warehouse,
    table: str,
    staged: DataFrame,
    row_count: int,
    full_refresh: bool,
) -> Merge:
    valid_df = staged.dropna(subset=ENTRY_KEY).drop("extract_no")
    if full_refresh:
        batch = keep_first(valid_df, [ENTRY_KEY], ["seq"]).drop("seq")
        return prepare_refresh(
            warehouse, table, batch, ENTRY_LAYOUT, batch_rows=row_count
        )
    return prepare_merge(
        warehouse,
        table,
        valid_df,
        ENTRY_LAYOUT,
        distinct=True,
        arrival="seq",
        batch_rows=row_count,
    )


def prepare_facts(
    warehouse: Warehouse, table: str, facts: DataFrame, *, full_refresh: bool = False
) -> Load:
    """Stage facts and prepare their merge. They must already be joined to the lookups and have a `seq` column.

    Facts that also have an `extract_no` are treated as a pull, which is skipped if the table has a later one.
    The staging table keeps duplicate ids, and only the first row per id is merged. Existing duplicates in the
    table are removed in the same write. The batch's profile, match coverage and hours reconciliation are logged
    and returned as `findings`; none of them blocks the load.
    """
    max_extract_no = F.max("extract_no" if "extract_no" in facts.columns else lit(None))
    staging = warehouse.draft(staging_table(table), facts, pull=max_extract_no)
    extract_no = staging.measures["pull"]
    if not staging.rows or (
        extract_no is not None and has_later_pull(warehouse, table, extract_no)
    ):
        warehouse.discard(staging)
        return Load(table)
    warehouse.publish(staging)
    staged = warehouse.read(staging.table)

    merge, metrics, reconciliation = run_concurrently(
        warehouse.spark,
        [
            lambda: _prepare_write(
                warehouse, table, staged, staging.rows, full_refresh
            ),
            lambda: staged.agg(*profile_measures(), *coverage_measures(lit(1))).first(),
            lambda: reconcile(staged).withColumnsRenamed(_LOADED_HOURS).first(),
        ],
    )
    findings = metrics.asDict() | reconciliation.asDict()
    _log_findings(table, findings)
    return Load(
        table, staging.rows - reconciliation.dropped_rows, merge, extract_no, findings
    )


def prepare_entries(
    warehouse: Warehouse,
    table: str,
    raw: DataFrame,
    lookups: Lookups,
    *,
    full_refresh: bool = False,
) -> Load:
    """Flatten one pull of raw entries, join them to the lookups, and prepare the load."""
    facts = lookups.link(flatten(raw, ["seq", "extract_no"]))
    return prepare_facts(warehouse, table, facts, full_refresh=full_refresh)


def sync_entries(
    warehouse: Warehouse,
    table: str,
    raw: DataFrame,
    lookups: Lookups,
    *,
    full_refresh: bool = False,
) -> Load:
    """Load one pull of raw entries. With `full_refresh`, they replace all rows in the table."""
    return prepare_entries(
        warehouse, table, raw, lookups, full_refresh=full_refresh
    ).commit()


def backfill_entries(
    warehouse: Warehouse,
    table: str,
    raw: DataFrame,
    lookups: Lookups,
    start_date: date,
    end_date: date,
) -> Load:
    """Load the latest version, across all pulls, of each entry that starts in the given UTC date range.

    A backfill is a repair operation, so it deduplicates the table even if the range has no entries.
    """
    facts = get_current_facts(raw, ["seq"]).filter(
        Period(start_date, end_date).contains(to_utc_date("start_time"))
    )
    load = prepare_facts(warehouse, table, lookups.link(facts)).commit()
    if load.merge is None:
        remove_duplicates(warehouse, table, ENTRY_KEY)
    return load
