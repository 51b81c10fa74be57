"""Link tracker entries to planner people by email and to planner projects by name.

A lookup has one row per `lookup_key`, with its `plan_id` and the number of distinct ids sharing
that key (`candidate_ids`). Lookups grow with the company, so they are joined, and broadcast only
while small. A lookup built with `scope_cols`, such as the pull, adds those columns to the join key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, max_by

from hourloom.functions.text import normalize_text, strip
from hourloom.operators.joins import lookup_join
from hourloom.session import run_concurrently
from hourloom.storage import materialize


def is_valid_plan_id(id_col: str) -> Column:
    """Return whether a planner id is valid for linking; null and 0 are not."""
    return col(id_col) != 0


def _build_lookup(
    df: DataFrame, join_key: Column, scope_cols: Sequence[str]
) -> DataFrame:
    return (
        df.filter((join_key != "") & is_valid_plan_id("id"))
        .groupBy(*scope_cols, join_key.alias("lookup_key"))
        .agg(
            max_by("id", "seq").alias("plan_id"),
            count_distinct("id").alias("candidate_ids"),
        )
    )


def person_lookup(people_df: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Build a lookup keyed by lowercased, trimmed email, keeping the latest person for each key."""
    return _build_lookup(people_df, normalize_text("email"), scope_cols)


def project_lookup(projects_df: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Build a lookup keyed by trimmed, case-sensitive name, keeping the latest project for each key."""
    return _build_lookup(projects_df, strip("name"), scope_cols)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: Column, output_col: str
) -> DataFrame:
    """Set `output_col` to the lookup id for `join_key`, or null if unmatched. No rows are dropped or duplicated."""
    ids_df = lookup_df.drop("candidate_ids")
    joined_df = lookup_join(
        df.withColumn("lookup_key", join_key), ids_df, ids_df.drop("plan_id").columns
    )
    return joined_df.withColumn(output_col, col("plan_id")).drop(
        "lookup_key", "plan_id"
    )


def link_people(
    facts_df: DataFrame, lookup_df: DataFrame, clean: bool = False
) -> DataFrame:
    """Set `plan_person_id` by exact email match. If `clean` is set, normalize the email first."""
    return join_lookup(
        facts_df,
        lookup_df,
        normalize_text("user_email") if clean else col("user_email"),
        "plan_person_id",
    )


def link_projects(
    facts_df: DataFrame, lookup_df: DataFrame, clean: bool = False
) -> DataFrame:
    """Set `plan_project_id` by exact name match. If `clean` is set, trim the name first."""
    return join_lookup(
        facts_df,
        lookup_df,
        strip("project_name") if clean else col("project_name"),
        "plan_project_id",
    )


def is_linked() -> Column:
    """Return whether a fact is linked to both a planner person and a planner project."""
    return col("plan_person_id").isNotNull() & col("plan_project_id").isNotNull()


class Lookups(NamedTuple):
    people: DataFrame
    projects: DataFrame

    def materialized(self) -> Lookups:
        """Materialize both lookups concurrently, so the optimizer knows their sizes when planning joins."""
        return Lookups(
            *run_concurrently(
                self.people.sparkSession, [partial(materialize, df) for df in self]
            )
        )

    def link(self, facts_df: DataFrame, clean: bool = False) -> DataFrame:
        """Set both planner ids and both match flags, adding the columns if they are missing."""
        return link_projects(
            link_people(facts_df, self.people, clean), self.projects, clean
        ).withColumns(
            {
                "person_matched_by_email": col("plan_person_id").isNotNull(),
                "project_matched_by_name": col("plan_project_id").isNotNull(),
            }
        )
