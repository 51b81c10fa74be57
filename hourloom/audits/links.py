"""Diagnose entries that fail to link to planner records, and suggest matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    struct,
    substr,
    when,
)

from hourloom.entries.lookups import Lookups, is_valid_plan_id
from hourloom.functions.text import blank_to_null, normalize_text
from hourloom.operators.components import group_by_shared_values
from hourloom.operators.joins import lookup_join, union_with_source
from hourloom.operators.similarity import find_closest_matches
from hourloom.storage import materialize


def find_unlinked_values(
    facts_df: DataFrame, lookups: Lookups, people_df: DataFrame, projects_df: DataFrame
) -> DataFrame:
    """Return the emails and project names that match no lookup key, each with the likely `reason`.

    `people_df` and `projects_df` contain all pulls. Entries are aggregated per value before any join.
    """
    keys_df = union_with_source(
        {"person": lookups.people, "project": lookups.projects}, "kind"
    )
    values_by_kind = create_map(
        lit("person"), "user_email", lit("project"), "project_name"
    )
    unlinked_df = (
        facts_df.select(
            explode(values_by_kind).alias("kind", "raw_value"),
            "duration_seconds",
            "date",
        )
        .groupBy("kind", "raw_value")
        .agg(
            count("*").alias("entries"),
            F.sum("duration_seconds").alias("seconds"),
            F.max("date").alias("last_date"),
        )
        .join(
            keys_df.withColumnRenamed("lookup_key", "raw_value"),
            ["kind", "raw_value"],
            "left_anti",
        )
    )
    known_values_df = (
        keys_df.select(
            "kind",
            normalize_text("lookup_key").alias("folded"),
            lit(True).alias("is_key"),
        )
        .union(people_df.select(lit("person"), normalize_text("email"), lit(False)))
        .union(projects_df.select(lit("project"), normalize_text("name"), lit(False)))
        .groupBy("kind", "folded")
        .agg(F.max("is_key").alias("is_key"))
    )
    reason = (
        when(col("folded") == "", "blank")
        .when(col("is_key"), "case_or_padding")
        .when(~col("is_key"), "former_or_invalid")
        .otherwise("unknown")
    )
    joined_df = lookup_join(
        unlinked_df.withColumn("folded", normalize_text("raw_value")),
        known_values_df,
        ["kind", "folded"],
    )
    return joined_df.select(
        "kind", "raw_value", reason.alias("reason"), "entries", "seconds", "last_date"
    )


def find_closest_projects(
    facts_df: DataFrame, lookup_df: DataFrame, max_distance: int
) -> DataFrame:
    """Fuzzy-match each unlinked project name to the closest planner name, ignoring case and surrounding whitespace."""
    unlinked_df = materialize(
        facts_df.filter(col("project_name") != "")
        .groupBy("project_name")
        .agg(count("*").alias("entries"))
        .join(
            lookup_df.select(col("lookup_key").alias("project_name")),
            "project_name",
            "left_anti",
        )
        .withColumn("probe", normalize_text("project_name"))
    )
    candidates_df = lookup_df.select(
        normalize_text("lookup_key").alias("text"),
        struct("lookup_key", "plan_id").alias("choice"),
    )
    matches_df = find_closest_matches(
        unlinked_df.select("probe").distinct(), candidates_df, max_distance
    )
    return lookup_join(unlinked_df, matches_df, "probe").select(
        "project_name",
        "entries",
        col("choice.lookup_key").alias("suggested_name"),
        col("choice.plan_id").alias("plan_project_id"),
        "distance",
    )


def _group_by_alias(tracker_df: DataFrame, planner_df: DataFrame) -> DataFrame:
    """Return both sources' distinct (`member`, normalized `alias`) pairs, with their connected component as `group`."""
    pairs_df = tracker_df.union(planner_df).toDF("member", "alias").distinct()
    normalized_df = materialize(
        pairs_df.withColumn("alias", blank_to_null(normalize_text("alias"))).distinct()
    )
    return group_by_shared_values(normalized_df, "member", "alias")


def _count_group_members(components_df: DataFrame, is_planner: Column) -> DataFrame:
    return components_df.groupBy("group").agg(
        count_distinct(when(~is_planner, col("member"))).alias("tracker_members"),
        count_distinct(when(is_planner, col("member"))).alias("planner_members"),
        count_distinct("alias").alias("aliases"),
        F.max("member").alias("last_member"),
    )


def person_identities(raw_df: DataFrame, people_df: DataFrame) -> DataFrame:
    """Resolve every tracker and planner account to an identity by transitively matching shared emails."""
    components_df = _group_by_alias(
        raw_df.filter(col("userId") != "").select(
            concat(lit("tracker:"), "userId"), "userEmail"
        ),
        people_df.filter(is_valid_plan_id("id")).select(
            concat(lit("plan:"), "id"), "email"
        ),
    )
    counts_df = _count_group_members(components_df, col("member").startswith("plan:"))
    return lookup_join(
        components_df.select("member", "group").distinct(), counts_df, "group", "inner"
    ).select(
        col("member").alias("account"),
        col("group").alias("identity_id"),
        col("tracker_members").alias("tracker_accounts"),
        col("planner_members").alias("plan_accounts"),
        col("aliases").alias("emails"),
    )


def project_aliases(raw_df: DataFrame, projects_df: DataFrame) -> DataFrame:
    """Return every tracker project with the planner project it transitively matches by name, if unambiguous."""
    # The prefixes sort tracker projects first, so each group takes its id from a tracker project.
    tracker_prefix, planner_prefix = "1:", "2:"
    components_df = _group_by_alias(
        raw_df.filter(col("projectId") != "").select(
            concat(lit(tracker_prefix), "projectId"), "projectName"
        ),
        projects_df.filter(is_valid_plan_id("id")).select(
            concat(lit(planner_prefix), "id"), "name"
        ),
    )
    counts_df = _count_group_members(
        components_df, col("member").startswith(planner_prefix)
    )
    tracker_members_df = (
        components_df.filter(col("member").startswith(tracker_prefix))
        .select("member", "group")
        .distinct()
    )

    def strip_prefix(col_name: str) -> Column:
        return substr(col_name, lit(len(tracker_prefix) + 1))

    return lookup_join(tracker_members_df, counts_df, "group", "inner").select(
        strip_prefix("member").alias("project_id"),
        strip_prefix("group").alias("group_id"),
        col("aliases").alias("names"),
        col("planner_members").alias("plan_candidates"),
        when(
            col("planner_members") == 1, strip_prefix("last_member").try_cast("bigint")
        ).alias("plan_project_id"),
    )
