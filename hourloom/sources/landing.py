"""The landing zone for data pulled from the planner and tracker APIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourloom.entries.facts import get_current_facts
from hourloom.entries.lookups import (
    Lookups,
    link_people,
    link_projects,
    person_lookup,
    project_lookup,
)
from hourloom.entries.totals import sum_entries
from hourloom.functions.times import ISO_TIMESTAMP_FORMAT
from hourloom.session import configure
from hourloom.sources.extracts import get_current_records, newest_extract
from hourloom.sources.schemas import LANDED_TABLE_SCHEMAS, PLANNER_TABLES
from hourloom.storage import FileSystem, infer_format


def append_to(path: str, rows: DataFrame) -> None:
    """Append rows to the landed table at `path`."""
    rows.write.save(
        path, infer_format(path), mode="append", timestampFormat=ISO_TIMESTAMP_FORMAT
    )


class LandingZone:
    """Reads tables from `<folder>/<table>.parquet` (file or directory), falling back to JSON Lines in `<table>.json`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder)
        self._files = FileSystem(spark, self.folder)

    def path(self, name: str) -> str:
        """Return the table's path, defaulting to Parquet if the table does not exist yet."""
        parquet_path, json_path = (
            f"{self.folder}/{name}.{extension}" for extension in ("parquet", "json")
        )
        return (
            json_path
            if not self._files.exists(parquet_path) and self._files.exists(json_path)
            else parquet_path
        )

    def table(self, name: str) -> DataFrame:
        """Read a full table, using an explicit schema when known to avoid reading file footers."""
        reader = (
            self.spark.read.schema(LANDED_TABLE_SCHEMAS[name])
            if name in LANDED_TABLE_SCHEMAS
            else self.spark.read
        )
        path = self.path(name)
        return reader.format(infer_format(path)).load(path)

    def has(self, name: str) -> bool:
        return self._files.exists(self.path(name))

    def newest(self, name: str) -> DataFrame:
        return newest_extract(self.table(name))

    def current(self, name: str) -> DataFrame:
        """Return the latest record per id in a planner table, across all pulls."""
        return get_current_records(self.table(name))

    def planner_tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in PLANNER_TABLES}

    def person_lookup(self) -> DataFrame:
        return person_lookup(self.newest("people"))

    def project_lookup(self) -> DataFrame:
        return project_lookup(self.newest("projects"))

    def lookups(self) -> Lookups:
        """Return the person and project lookups from the latest pull."""
        return Lookups(self.person_lookup(), self.project_lookup())

    def current_entries(self) -> DataFrame:
        """Return the latest version of each time entry as a fact row, without joining the planner lookups."""
        return get_current_facts(self.table("time_entries"))

    def daily_project_time(self) -> DataFrame:
        """Sum the current entries by project name, billable flag and date, and add `plan_project_id`."""
        daily_totals = sum_entries(
            self.current_entries(), "project_name", "is_billable", "date"
        )
        return link_projects(daily_totals, self.project_lookup())

    def entries_with_people(self) -> DataFrame:
        """Join the current entries to the person lookup only, avoiding the project join."""
        return link_people(self.current_entries(), self.person_lookup())

    def linked_entries(self) -> DataFrame:
        """Join the current entries to the person and project lookups."""
        return self.lookups().link(self.current_entries())
