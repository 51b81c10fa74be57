"""Legacy tables and business units shared by several job types."""

from __future__ import annotations

from hourloom.audits.pages import is_report_complete
from hourloom.audits.stored_entries import SyncUnit
from hourloom.layouts import KeyRanges
from hourloom.sources.landing import LandingZone
from hourloom.sources.pages import report_entries
from hourloom.sources.schemas import RECORD_KEY
from hourloom.sync.tables import copy_table
from hourloom.sync.time_entries import ENTRY_LAYOUT
from hourloom.warehouse import Warehouse

ENTRY_TABLE = "tracked_time"
ASSIGNMENT_TABLE = "plan_assignments"

# Maps each warehouse table to the landing table written by the legacy loader.
_STORED_TABLE_NAMES = {
    ENTRY_TABLE: "stored_entries",
    ASSIGNMENT_TABLE: "stored_assignments",
}


def warehouse_with_stored_tables(
    landing: LandingZone, out_dir: str | None
) -> Warehouse:
    legacy_tables = {
        table: landing.table(name)
        for table, name in _STORED_TABLE_NAMES.items()
        if landing.has(name)
    }
    return Warehouse(landing.spark, out_dir, legacy_tables)


def name_stored_tables(warehouse: Warehouse) -> None:
    """Copy the legacy tables unchanged into the warehouse database, skipping any that are already there."""
    for table, layout in (
        (ENTRY_TABLE, ENTRY_LAYOUT),
        (ASSIGNMENT_TABLE, KeyRanges(RECORD_KEY)),
    ):
        if warehouse.exists(table) and not warehouse.holds(table):
            copy_table(warehouse, table, warehouse.read(table), layout)


def tracker_units(landing: LandingZone) -> list[SyncUnit]:
    """Return one sync unit for typed entries and one for raw tracker responses."""
    parsed_entries = report_entries(landing.table("report_pages"))
    return [
        SyncUnit(landing.table("time_entries")),
        SyncUnit(parsed_entries, is_report_complete(landing.newest("report_pages"))),
    ]
