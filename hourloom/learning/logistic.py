"""Logistic regression with deterministic scores.

MLlib sums gradients in task completion order, so its weights differ in their least significant bits
from run to run. They are rounded here, and rows are scored with plain column arithmetic.
"""

from __future__ import annotations

import json
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    from_json,
    get,
    lit,
    transform,
    unwrap_udt,
)

from hourloom.functions.numbers import null_to_zero, total
from hourloom.session import create_summary_df
from hourloom.storage import materialize_measured

_WEIGHT_DECIMALS = 3
# Training stops when the relative improvement in loss falls below this value. There is no iteration limit.
_TOLERANCE = 1e-6
_UNLIMITED = 2**31 - 1


def fit_logistic(
    training_df: DataFrame,
    l2_penalty: float,
    positive_weights: int = 0,
    times: str | None = None,
) -> DataFrame:
    """Fit a model that predicts a boolean `label` from a `features` vector. Return one row of `intercept` and `weights`.

    `l2_penalty` shrinks weights toward 0 and is divided by the number of examples. Unless both classes
    are present, the model is intercept-only and predicts the smoothed positive rate. To constrain
    all weights to be non-negative, set `positive_weights` to the number of features.
    `times` names a sample weight column holding the number of examples that each row represents.
    """
    sample_weight = col(times) if times else lit(1)
    training_df, class_counts = materialize_measured(
        training_df.select(
            "features", col("label").cast("double"), *([times] if times else [])
        ),
        positives=total(sample_weight, col("label") == 1),
        negatives=total(sample_weight, col("label") == 0),
    )
    intercept = math.log(
        (class_counts["positives"] + 1) / (class_counts["negatives"] + 1)
    )
    weights = []
    if class_counts["positives"] and class_counts["negatives"]:
        reg_param = l2_penalty / sum(class_counts.values())
        estimator = LogisticRegression(
            regParam=reg_param,
            standardization=False,
            tol=_TOLERANCE,
            maxIter=_UNLIMITED,
        )
        if times:
            estimator.setWeightCol(times)
        if positive_weights:
            estimator.setLowerBoundsOnCoefficients(
                Matrices.dense(1, positive_weights, [0.0] * positive_weights)
            )
        fitted_model = estimator.fit(training_df)
        intercept = fitted_model.intercept
        weights = fitted_model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
    model_rows = [(round(intercept, _WEIGHT_DECIMALS), weights)]
    return create_summary_df(
        training_df.sparkSession, model_rows, "intercept double, weights array<double>"
    )


def with_probability(df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add the model's `probability` for each row's `features` vector, which may be sparse or dense."""
    model_row = model_df.first()
    # Embed the weights as one literal in the query plan. As a column, they would be copied into every row.
    weights = from_json(lit(json.dumps(model_row.weights)), "array<double>")
    vector = unwrap_udt("features")

    def apply_weight(value: Column, index: Column) -> Column:
        return value * null_to_zero(
            get(weights, coalesce(get(vector["indices"], index), index))
        )

    margin = aggregate(
        transform(vector["values"], apply_weight),
        lit(model_row.intercept),
        lambda acc, x: acc + x,
    )
    return df.withColumn("probability", 1 / (1 + exp(-margin)))
