"""Cluster users by how they log time.

K-means is implemented with integer aggregations, and initial centroids are sampled by hashing user IDs. The
clusters are therefore deterministic, regardless of the number of users or how they are partitioned.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    from_json,
    lit,
    ln,
    min_by,
    nvl,
    shiftrightunsigned,
    stddev_pop,
    struct,
    transform,
    xxhash64,
)

from hourloom.functions.numbers import SECONDS_PER_DAY, SECONDS_PER_HOUR
from hourloom.functions.times import is_workday
from hourloom.storage import materialize_measured

HABIT_FEATURES = ("entries_per_day", "mean_hours", "weekend_share", "billable_share")

_NUM_INITIALIZATIONS = 3
_TOLERANCE = 0.005
_FIXED_POINT_SCALE = 1_000_000

# One list of centroids per initialization.
Centroids = list[list[list[float]]]


def compute_habit_features(facts: DataFrame) -> DataFrame:
    """Compute the `HABIT_FEATURES` for each user from entries that have a date and a plausible duration."""
    entry_count = count("*")
    is_plausible = col("date").isNotNull() & col("duration_seconds").between(
        1, SECONDS_PER_DAY
    )
    return (
        facts.filter((col("user_id") != "") & is_plausible)
        .groupBy("user_id")
        .agg(
            (entry_count / count_distinct("date")).alias("entries_per_day"),
            (F.sum("duration_seconds") / entry_count / SECONDS_PER_HOUR).alias(
                "mean_hours"
            ),
            (count_if(~is_workday("date")) / entry_count).alias("weekend_share"),
            (count_if("is_billable") / entry_count).alias("billable_share"),
        )
    )


def _standardize(name: str, mean: float, deviation: float) -> Column:
    return (col(name) - mean) / deviation if deviation else lit(0.0)


def _with_nearest_centroid(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the `cluster_no` of the nearest centroid in the row's initialization (`start`), and the squared `distance` to it."""
    run_centroids = from_json(
        lit(json.dumps(centroids)), "array<array<array<double>>>"
    )[col("start")]
    distances = transform(
        run_centroids,
        lambda centroid: sum(
            (col("point")[i] - centroid[i]) ** 2 for i in range(len(HABIT_FEATURES))
        ),
    )
    nearest_cols = {
        "distance": array_min("distances"),
        "cluster_no": array_position("distances", col("distance")) - 1,
    }
    return points.withColumn("distances", distances).withColumns(nearest_cols)


def _initialize_centroids(points: DataFrame, num_clusters: int) -> Centroids:
    """Choose centroids with k-means++, sampling users in proportion to their squared distance from the nearest centroid."""
    centroids = [[] for _ in range(_NUM_INITIALIZATIONS)]
    for cluster_no in range(num_clusters):
        uniform_sample = (
            shiftrightunsigned(xxhash64("user_id", "start", lit(cluster_no)), 11) + 1
        ) / float(1 << 53)
        weight = nvl("distance", lit(1.0))
        sampled_point = min_by("point", struct(-ln(uniform_sample) / weight, "user_id"))
        for run, point in (
            _with_nearest_centroid(points, centroids)
            .filter(weight > 0)
            .groupBy("start")
            .agg(sampled_point)
            .collect()
        ):
            centroids[run].append(point)
    return centroids


def _fit_centroids(points: DataFrame, centroids: Centroids) -> list[list[float]]:
    """Iterate all runs to convergence. Return the centroids of the run with the most non-empty clusters, then the lowest cost."""
    sum_exprs = [
        F.sum(F.round(value * _FIXED_POINT_SCALE).cast("bigint"))
        for value in [col("point")[i] for i in range(len(HABIT_FEATURES))]
    ]
    cost_expr = F.sum(F.round(col("distance") * _FIXED_POINT_SCALE).cast("bigint"))
    max_shift = math.inf
    while max_shift > _TOLERANCE:
        cluster_stats = (
            _with_nearest_centroid(points, centroids)
            .groupBy("start", "cluster_no")
            .agg(count("*"), cost_expr, *sum_exprs)
        )
        max_shift, costs = 0.0, [[] for _ in centroids]
        for run, cluster_no, size, cluster_cost, *totals in cluster_stats.collect():
            mean = [total / size / _FIXED_POINT_SCALE for total in totals]
            max_shift, centroids[run][cluster_no] = (
                max(max_shift, math.dist(mean, centroids[run][cluster_no])),
                mean,
            )
            costs[run].append(cluster_cost)
    return centroids[
        min(
            range(_NUM_INITIALIZATIONS),
            key=lambda run: (-len(costs[run]), sum(costs[run])),
        )
    ]


def with_clusters(habit_features: DataFrame, num_clusters: int) -> DataFrame:
    """Add `cluster_no` by running k-means on the standardized features and keeping the best of several initializations."""
    habit_features, stats = materialize_measured(
        habit_features,
        users=count("*"),
        means=array(*map(F.mean, HABIT_FEATURES)),
        deviations=array(*map(stddev_pop, HABIT_FEATURES)),
    )
    if not any(stats["deviations"]):
        return habit_features.withColumn("cluster_no", lit(0).cast("bigint"))

    points = habit_features.withColumn(
        "point",
        array(*map(_standardize, HABIT_FEATURES, stats["means"], stats["deviations"])),
    )
    replicated_points = points.withColumn(
        "start", explode(lit(list(range(_NUM_INITIALIZATIONS))))
    )
    centroids = _fit_centroids(
        replicated_points, _initialize_centroids(replicated_points, num_clusters)
    )
    return _with_nearest_centroid(
        points.withColumn("start", lit(0)), [centroids]
    ).select(*habit_features.columns, "cluster_no")
