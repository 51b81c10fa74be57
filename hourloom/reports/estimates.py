"""Approximate aggregates using sketches, which are compact, merge in any order and avoid shuffling every value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from hourloom.entries.profile import distinct_count_columns
from hourloom.functions.numbers import total
from hourloom.operators.totals import with_totals
from hourloom.reports.activity import trailing_days_window

# 2^14 HyperLogLog (HLL) registers give a standard error of 0.8% with at most 16 KB per sketch.
SKETCH_PRECISION = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PERCENTILES = (50, 90, 99)


def pull_sketches(facts: DataFrame) -> DataFrame:
    """Return each extract's entry count and HLL sketches of its users, projects and entry ids."""
    sketches = [
        hll_sketch_agg(col, SKETCH_PRECISION).alias(name)
        for name, col in distinct_count_columns().items()
    ]
    return facts.groupBy("extract_no").agg(count("*").alias("entries"), *sketches)


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per extract and overall. The overall row has a null `extract_no`."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in distinct_count_columns()
    ]
    return with_totals(
        sketches, ["extract_no"], [total("entries").alias("entries"), *estimates]
    ).drop("depth")


def duration_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate percentiles of positive durations per project and overall. The overall row has a null `project_id`."""
    durations = facts.filter(F.col("duration_seconds") > 0).select(
        "project_id", "duration_seconds"
    )
    quantiles = percentile_approx(
        "duration_seconds", [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    measures = [
        count("duration_seconds").alias("entries"),
        quantiles.alias("quantiles"),
    ]
    return with_totals(durations, ["project_id"], measures).select(
        "project_id",
        "entries",
        *[
            F.col("quantiles")[i].alias(f"p{p}_seconds")
            for i, p in enumerate(PERCENTILES)
        ],
    )


def active_users(facts: DataFrame, days: int) -> DataFrame:
    """Estimate distinct users over the trailing `days` calendar days, by client and date."""
    daily_sketches = (
        facts.filter((F.col("user_id") != "") & F.col("date").isNotNull())
        .groupBy("client_id", "date")
        .agg(
            count("*").alias("entries"),
            hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
        )
    )
    approx_user_count = hll_sketch_estimate(
        hll_union_agg("users").over(trailing_days_window("client_id", days))
    )
    return daily_sketches.select(
        "client_id", "date", "entries", approx_user_count.alias(f"users_{days}d")
    )
