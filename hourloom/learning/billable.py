"""Predict whether an entry is billable.

The model is stored in two tables: each project's billable share, and a logistic regression over that share and
the hashed client, task, tags and words of an entry. Amounts are excluded because they leak the label.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, count, count_if, lit, transform

from hourloom.functions.numbers import null_to_zero, total
from hourloom.learning.features import log_odds, words
from hourloom.learning.logistic import fit_logistic, with_probability
from hourloom.operators.joins import lookup_join
from hourloom.warehouse import Warehouse

PROJECT_TABLE = "billable_model_projects"
WEIGHT_TABLE = "billable_model_weights"

_NUM_HASHED_FEATURES = 1 << 14
_REGULARIZATION = 3.0
# Pseudo-count that smooths a project's billable share toward the overall share.
_PRIOR_ENTRIES = 8


def _add_prefix(prefix: str, values: Column) -> Column:
    return transform(values, lambda value: concat(lit(f"{prefix}:"), value))


def _with_features(facts: DataFrame, project_counts: DataFrame) -> DataFrame:
    overall_share = project_counts.select(
        (total("billable_entries") + 1) / (total("flagged_entries") + 2)
    ).scalar()
    smoothed_share = (
        null_to_zero("billable_entries") + _PRIOR_ENTRIES * overall_share
    ) / (null_to_zero("flagged_entries") + _PRIOR_ENTRIES)
    tokens = concat(
        _add_prefix("client", array("client_id")),
        _add_prefix("task", array("task_name")),
        _add_prefix("tag", col("tags")),
        words("description"),
    )
    enriched_df = lookup_join(facts, project_counts, "project_id").withColumns(
        {"project_odds": log_odds(smoothed_share), "tokens": tokens}
    )
    hashed_df = HashingTF(
        inputCol="tokens",
        outputCol="hashed",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    ).transform(enriched_df)
    return VectorAssembler(
        inputCols=["project_odds", "hashed"], outputCol="features"
    ).transform(hashed_df)


def train_billable_model(facts: DataFrame, warehouse: Warehouse) -> None:
    """Train on facts whose `is_billable` is known, and save the model in the warehouse."""
    count_exprs = [
        count("*").alias("flagged_entries"),
        count_if("is_billable").alias("billable_entries"),
    ]
    warehouse.replace(PROJECT_TABLE, facts.groupBy("project_id").agg(*count_exprs))
    training_df = _with_features(facts, warehouse.read(PROJECT_TABLE)).withColumn(
        "label", col("is_billable")
    )
    warehouse.replace(WEIGHT_TABLE, fit_logistic(training_df, _REGULARIZATION))


def score_billable(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the saved model's `probability` that each fact is billable, and the `predicted` label."""
    scored_df = with_probability(
        _with_features(facts, warehouse.read(PROJECT_TABLE)),
        warehouse.read(WEIGHT_TABLE),
    )
    return scored_df.select(
        *facts.columns, "probability", (col("probability") >= 0.5).alias("predicted")
    )
