"""Jobs that repair the links between tracker and planner records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourloom.audits.links import (
    find_closest_projects,
    person_identities,
    project_aliases,
    find_unlinked_values,
)
from hourloom.entries.facts import flatten
from hourloom.sources.landing import LandingZone


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched emails and project names, with the likely cause and the logged time affected."""
    landing = LandingZone(spark, data_dir)
    people_df = landing.table("people")
    projects_df = landing.table("projects")
    return find_unlinked_values(
        landing.current_entries(), landing.lookups(), people_df, projects_df
    )


def fuzzy_project_matches(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Find the closest planner project within `max_distance` edits of each unmatched project name."""
    landing = LandingZone(spark, data_dir)
    return find_closest_projects(
        flatten(landing.table("time_entries")), landing.project_lookup(), max_distance
    )


def resolve_person_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tracker and planner accounts that are transitively connected by shared emails into one identity."""
    landing = LandingZone(spark, data_dir)
    return person_identities(landing.table("time_entries"), landing.table("people"))


def resolve_project_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match tracker projects to planner projects on any current or historical name of either."""
    landing = LandingZone(spark, data_dir)
    return project_aliases(landing.table("time_entries"), landing.table("projects"))
