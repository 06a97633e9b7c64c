"""Graph algorithms implemented as iterative joins.

Neighbours are aggregated, never collected into lists, and salted joins spread a high-degree node's edges across tasks.
Each step is materialized to shared storage, which truncates lineage and limits recomputation after executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.operators.extremes import first_per_key
from ratemill.operators.skew import salted_join
from ratemill.sources.scratch import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `src`-`dst` with the smallest node of its `component`.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), so the number of iterations is logarithmic in the longest path. Self-loops are ignored.
    """
    parent_edges = edges.filter("src <> dst").selectExpr(
        "greatest(src, dst) AS node", "least(src, dst) AS parent"
    )
    parent_edges = materialize(parent_edges.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(materialize(_large_star(parent_edges))))
    roots = parent_edges.selectExpr("parent AS node", "parent").distinct()
    return parent_edges.unionByName(roots).withColumnRenamed("parent", "component")


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    joined_df = salted_join(edges, grandparents, ["parent"], ["node"], "left")
    return joined_df.selectExpr("node", "coalesce(smallest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node, and all its other parents, to its smallest parent."""
    joined_df = salted_join(edges, _min_parent_per_node(edges), ["node"], ["parent"])
    return joined_df.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, is_child)")
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return node_stats.filter("is_child = 1 AND links > 1").isEmpty()


def breadth_first_search(
    edges: DataFrame, graph_key_cols: Sequence[str], root: str
) -> DataFrame:
    """Run a breadth-first search from `root` in many graphs at once, with no depth limit, propagating an amount.

    Edges go from `src` to `dst` within the graph identified by `graph_key_cols`, and each must have a reverse edge.
    Traversing an edge gives amount * `multiplier` / `divisor`. Among parallel edges, the lowest `preference` is used.
    For every `node`, returns its `hops` from the root, its `amount` given 1 at the root, and `via`, its smallest
    predecessor on a shortest path. All three are null for unreachable nodes.

    Edges into visited nodes are pruned at each iteration, so deeper levels process less data. The first iteration
    scans `edges` three times, so it should be materialized.
    """
    node_key = ["dst", *graph_key_cols]
    roots = edges.filter(F.col("dst") == root).select(*node_key).distinct()
    levels = [
        roots.selectExpr(
            *node_key, "CAST(NULL AS STRING) AS src", "1D AS amount", "0 AS hops"
        )
    ]
    remaining_edges = edges.filter(F.col("dst") != root)
    frontier_edges = remaining_edges.filter(F.col("src") == root).withColumn(
        "amount", F.lit(1.0)
    )
    while True:
        candidates = frontier_edges.selectExpr(
            *node_key, "src", "preference", "amount * multiplier / divisor AS amount"
        )
        frontier, frontier_size = materialize_with_count(
            first_per_key(candidates, node_key, ["src", "preference"]).drop(
                "preference"
            )
        )
        if not frontier_size:
            break
        levels.append(frontier.withColumn("hops", F.lit(len(levels))))
        remaining_edges = materialize(
            remaining_edges.join(frontier, node_key, "left_anti")
        )
        frontier_edges = salted_join(
            remaining_edges,
            frontier.selectExpr(*graph_key_cols, "dst AS src", "amount"),
            [*graph_key_cols, "src"],
            ["dst"],
        )

    visited_nodes = reduce(DataFrame.unionByName, levels)
    all_nodes = visited_nodes.unionByName(
        remaining_edges.select(*node_key).distinct(), allowMissingColumns=True
    )
    return all_nodes.selectExpr(
        *graph_key_cols, "dst AS node", "hops", "src AS via", "amount"
    )
