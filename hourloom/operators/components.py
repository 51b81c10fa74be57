"""Connected components.

Uses the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The edge count never grows, and each iteration roughly halves path lengths, so long chains converge quickly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from hourloom.operators.joins import lookup_join
from hourloom.storage import materialize_measured


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step. Edges point from a `node` to a smaller `root`."""
    node = col("node")
    root = col("root")
    min_root = col("lowest")

    grandparents = edges.groupBy(node.alias("root")).agg(F.min(root).alias("lowest"))
    large_star = lookup_join(edges, grandparents, "root").select(
        node,
        coalesce(min_root, root).alias("root"),
        min_root.isNotNull().alias("moved"),
    )

    min_root_by_node = large_star.groupBy(node).agg(F.min(root).alias("lowest"))
    has_smaller_root = root != min_root
    small_star = lookup_join(large_star, min_root_by_node, "node", "inner").select(
        when(has_smaller_root, root).otherwise(node).alias("node"),
        min_root.alias("root"),
        (col("moved") | has_smaller_root).alias("moved"),
    )
    return small_star.groupBy(node, root).agg(F.max("moved").alias("moved"))


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component. Root nodes have no output row."""
    edges = input_edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges, metrics = materialize_measured(edges.distinct(), moved=count("*"))
    while metrics["moved"]:
        edges, metrics = materialize_measured(
            _contract_edges(edges), moved=count_if("moved")
        )
        edges = edges.drop("moved")
    return edges


def group_by_shared_values(df: DataFrame, member_col: str, value_col: str) -> DataFrame:
    """Add a `group` column with the smallest member transitively connected through shared non-null values.

    For each of its values, a member is linked only to the smallest member with that value, so the edge
    count is linear rather than quadratic in the number of members that share a value.
    """
    non_null = df.filter(col(value_col).isNotNull())
    min_members = non_null.groupBy(value_col).agg(F.min(member_col).alias("hub"))
    roots = connected_components(
        lookup_join(non_null, min_members, value_col, "inner"), member_col, "hub"
    )
    labelled = lookup_join(df, roots.withColumnRenamed("node", member_col), member_col)
    return labelled.withColumn("group", coalesce("root", member_col)).drop("root")
