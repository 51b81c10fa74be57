"""Rollups over parent-child hierarchies of any depth, using pointer doubling.

After k iterations, each node holds its 2^k-th ancestor and the totals of all nodes fewer than 2^k
levels below it. This needs one row per node and log(depth) iterations, whereas a closure table
would grow quadratically with depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
)

from hourloom.functions.numbers import null_to_zero
from hourloom.operators.joins import lookup_join
from hourloom.storage import materialize_measured


def _init_traversal(nodes_df: DataFrame) -> DataFrame:
    parents_df = nodes_df.select(
        col("node").alias("parent"), col("node").alias("ancestor")
    )
    return lookup_join(nodes_df, parents_df, "parent").select(
        "node",
        "weight",
        "ancestor",
        col("node").alias("top"),
        lit(0).cast("bigint").alias("depth"),
        col("node").alias("lowest"),
        lit(1).cast("bigint").alias("members"),
        # Totals that wrap around a cycle are discarded later, but must not overflow before then.
        col("weight").cast("decimal(38,0)").alias("total"),
    )


def _pointer_jump(state_df: DataFrame) -> DataFrame:
    """Double the distance each node has traversed, over both its ancestors and its descendants."""
    ancestors_df = state_df.select(
        col("node").alias("ancestor"),
        struct("ancestor", "top", "depth", "lowest").alias("above"),
    )
    descendants_df = state_df.groupBy(col("ancestor").alias("node")).agg(
        struct(F.sum("members").alias("members"), F.sum("total").alias("total")).alias(
            "below"
        )
    )
    return lookup_join(
        state_df.join(descendants_df, "node", "left"), ancestors_df, "ancestor"
    ).select(
        "node",
        "weight",
        col("above.ancestor").alias("ancestor"),
        coalesce("above.top", "top").alias("top"),
        (col("depth") + null_to_zero(col("above.depth") + 1)).alias("depth"),
        least("lowest", "above.lowest").alias("lowest"),
        (col("members") + null_to_zero("below.members")).alias("members"),
        (col("total") + null_to_zero("below.total")).alias("total"),
        col("above.lowest").alias("cycle"),
        col("below").isNotNull().alias("reached"),
        (col("above.lowest") < col("lowest")).alias("lowered"),
    )


def roll_up(nodes_df: DataFrame) -> DataFrame:
    """Roll up integer weights over a hierarchy with columns `node` (unique), `parent` and `weight`.

    Returns `node`, `weight`, its root (`top`), its `depth`, and the node count (`members`) and `total`
    weight of the node and its descendants. A node with a null or unknown parent is a root.
    Nodes on or leading to a cycle have a null `top` and `depth`, and each is still counted only once.
    """
    state_df, metrics = materialize_measured(
        _init_traversal(nodes_df), climbing=count("ancestor"), reached=count("*")
    )
    while metrics["climbing"]:
        previous_reached = metrics["reached"]
        state_df, metrics = materialize_measured(
            _pointer_jump(state_df),
            climbing=count("ancestor"),
            reached=count_if("reached"),
            lowered=count_if(col("reached") & col("lowered")),
        )
        # Once the set of 2^k-th ancestors stops shrinking, it contains exactly the nodes on cycles.
        # Once their `lowest` values also converge, each cycle is identified by its minimum node.
        if metrics["reached"] == previous_reached and not metrics["lowered"]:
            return _finalize_rollup(_propagate_cycle_totals(state_df))
    return _finalize_rollup(state_df)


def _propagate_cycle_totals(state_df: DataFrame) -> DataFrame:
    """Assign each node on a cycle the totals of all nodes on or leading to that cycle."""
    cycles_df = state_df.groupBy("cycle").agg(
        count("*").alias("all_members"), F.sum("weight").alias("all_total")
    )
    return lookup_join(state_df, cycles_df, "cycle").withColumns(
        {
            name: when(col("reached"), col(f"all_{name}")).otherwise(col(name))
            for name in ("members", "total")
        }
    )


def _finalize_rollup(state_df: DataFrame) -> DataFrame:
    has_root = col("ancestor").isNull()
    return state_df.select(
        "node",
        "weight",
        when(has_root, col("top")).alias("top"),
        when(has_root, col("depth")).alias("depth"),
        "members",
        col("total").cast("bigint"),
    )
