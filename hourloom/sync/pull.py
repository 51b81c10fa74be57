"""Land a new pull of all the data that a manifest requires, and sync it to the warehouse."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.session import run_concurrently
from hourloom.sources.connector import Pull
from hourloom.sources.landing import LandingZone, append_to
from hourloom.sources.outcomes import summarize_chain_outcomes
from hourloom.sources.pages import COLLECTION_CHAIN_KEY, PAGE_TABLES, select_page_table
from hourloom.storage import materialize_partitioned
from hourloom.sync.manifest import (
    LOOKUP_ENDPOINTS,
    RETIRED_TABLES,
    TRACKER,
    RunReport,
    sync_manifest,
)
from hourloom.sync.tables import LAST_EXTRACT
from hourloom.warehouse import Warehouse


def next_pull(landing: LandingZone, warehouse: Warehouse | None = None) -> Pull:
    """Return a pull starting now, with the next extract number after those in the landing zone and warehouse."""
    landed = [
        landing.table(name).agg(F.max("extract_no")).first()[0]
        for name in PAGE_TABLES
        if landing.has(name)
    ]
    synced = (
        [warehouse.notes(table).get(LAST_EXTRACT) for table in warehouse.tables()]
        if warehouse
        else []
    )
    return Pull(max(filter(None, landed + synced), default=0) + 1, datetime.now(UTC))


def required_collections(manifest: DataFrame) -> dict[str, list[dict[str, str]] | None]:
    """Map each endpoint required by the manifest's tables or the lookups to its configured `slices`."""
    specs = manifest.collect()
    active_specs = [
        spec
        for spec in specs
        if spec.source_kind != TRACKER and spec.table_name not in RETIRED_TABLES
    ]
    return dict.fromkeys(LOOKUP_ENDPOINTS) | {
        spec.endpoint: spec.slices for spec in active_specs
    }


def land_pull(responses: DataFrame, landing: LandingZone) -> DataFrame:
    """Materialize the responses so the requests run only once, then append them to the landing tables.

    Returns one row per pagination chain, with its `outcome` and counts. Tracker chains use the endpoint 'report'.
    """
    materialized = materialize_partitioned(responses, "page_table")
    write_tasks = [
        partial(append_to, landing.path(name), select_page_table(materialized, name))
        for name in PAGE_TABLES
    ]
    list(run_concurrently(landing.spark, write_tasks))
    return summarize_chain_outcomes(materialized, COLLECTION_CHAIN_KEY).fillna(
        {"endpoint": "report"}
    )


def pull_and_sync(
    manifest: DataFrame,
    responses: DataFrame,
    landing: LandingZone,
    warehouse: Warehouse,
    full_refresh: bool = False,
    **options: Any,
) -> RunReport:
    """Land a pull's responses (from `read_responses`), then run `sync_manifest` with `options`.

    Nothing is written to the warehouse until the pull has finished, and the run stops at the first table
    that depends on a failed request.
    """
    land_pull(responses, landing)
    return sync_manifest(
        manifest, *map(landing.table, PAGE_TABLES), warehouse, full_refresh, **options
    )
