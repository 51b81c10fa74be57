"""Suggest the project of an entry using a decision list.

Each context, such as a user or a word, has one rule: its most frequent project. An entry uses the
highest-confidence rule among its contexts, so the work per entry does not grow with the number of
projects that a user or a word co-occurs with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    desc,
    explode,
    lit,
    when,
)

from hourloom.learning.features import words
from hourloom.operators.dedupe import count_rows_per_key, keep_first
from hourloom.operators.joins import lookup_join

# Pseudo-count of counterexamples added to each rule, which lowers the confidence of rules with little support.
_PRIOR_MISSES = 2


def _explode_contexts() -> Column:
    user_context = when(col("user_id") != "", concat(lit("user:"), "user_id"))
    return explode(
        concat(array_compact(array(lit("anyone:"), user_context)), words("description"))
    )


def learn_project_rules(facts: DataFrame) -> DataFrame:
    """Return the `suggested_project_id` for each `context`, with that project's smoothed share as `confidence`."""
    pair_counts = count_rows_per_key(
        facts.withColumn("context", _explode_contexts()), ["context", "project_id"]
    )
    context_totals = pair_counts.groupBy("context").agg(
        F.sum("copies").alias("entries")
    )
    confidence = col("copies") / (col("entries") + _PRIOR_MISSES)
    return (
        keep_first(pair_counts, ["context"], [desc("copies"), "project_id"])
        .join(context_totals, "context")
        .select(
            "context",
            col("project_id").alias("suggested_project_id"),
            confidence.alias("confidence"),
        )
    )


def suggest_projects(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each fact's actual and suggested project. The suggestion is null only if there are no rules."""
    candidates = lookup_join(
        facts.select("entry_id", "project_id", _explode_contexts().alias("context")),
        rules,
        "context",
    )
    suggestions = keep_first(
        candidates.drop("context"),
        ["entry_id"],
        [desc("confidence"), "suggested_project_id"],
    )
    return suggestions.fillna({"confidence": 0.0})
