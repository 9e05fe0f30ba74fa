"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is materialized to shared storage, which truncates the query plan and limits
recomputation after an executor failure to one iteration. No step collects all of a node's
neighbours in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
)

from newsmill.operators.groups import join_per_key, with_group_aggregates
from newsmill.storage.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its connected component.

    ``edges`` has two columns of the same orderable type. The algorithm alternates the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    These steps never increase the edge count, and they shorten paths geometrically.

    Most nodes, such as duplicates of a story, are leaves with a single edge to a smaller node.
    Leaves are excluded from the iterations and inherit their parent's root at the end.
    """
    src_col, dst_col = edges.columns
    canonical_edges = (
        edges.select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .filter("node != root")
        .distinct()
    )
    flagged_edges, metrics = materialize_with_metrics(
        join_per_key(
            canonical_edges, _non_star_nodes(canonical_edges), ["node"], "left"
        ),
        tangled=count("tangled"),
    )
    leaf_edges = flagged_edges.filter("tangled IS NULL").drop("tangled")
    if not metrics["tangled"]:
        return leaf_edges
    core_edges = flagged_edges.filter("tangled").drop("tangled")
    while True:
        core_edges = materialize(_small_star(_large_star(core_edges)))
        if _non_star_nodes(core_edges).isEmpty():
            return core_edges.union(_redirect_edges(leaf_edges, core_edges))


def with_component(
    df: DataFrame,
    node_col: str,
    edges: DataFrame,
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add ``output_col``: the minimum node in the connected component of each row's ``node_col``.

    If ``size`` is given, also add a column of that name with the component's node count.
    """
    roots = connected_components(edges).toDF(node_col, output_col)
    labelled_df = df.join(roots, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )
    if size is None:
        return labelled_df
    component_sizes = roots.groupBy(output_col).agg((count("*") + 1).alias(size))
    return join_per_key(labelled_df, component_sizes, [output_col], "left").fillna(
        {size: 1}
    )


def _redirect_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with its parent, if it has one.

    ``parents`` must have at most one row per node.
    """
    endpoints = edges.toDF("node", "lesser")
    joined_df = join_per_key(
        endpoints, parents.toDF("lesser", "least"), ["lesser"], "left"
    )
    return joined_df.selectExpr("node", "coalesce(least, lesser) AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    return _redirect_edges(edges, edges.groupBy("node").agg(F.min("root"))).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = with_group_aggregates(edges, ["node"], least=F.min("root"))
    return joined_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with an outgoing edge and degree > 1. If empty, every component is a star."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    is_non_star = bool_or("points") & (count("*") > 1)
    return endpoints.groupBy("node").agg(is_non_star.alias("tangled")).filter("tangled")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the weighted PageRank ``rank`` of each ``node`` over a fixed number of iterations.

    ``nodes`` has one column of distinct nodes, and ``edges`` has three: source, destination and
    weight. Ranks start uniform. Each node distributes a ``damping`` fraction of its rank over its
    outgoing edges in proportion to their weights. The remainder, including the rank of dangling
    nodes, is redistributed uniformly, so the ranks sum to 1.
    """
    nodes, node_metrics = materialize_with_metrics(nodes.toDF("node"), nodes=count("*"))
    weighted_edges = edges.toDF("node", "candidate", "weight")
    transitions = materialize(
        with_group_aggregates(weighted_edges, ["node"], total=F.sum("weight")).select(
            "node", "candidate", (expr("weight / total") * damping).alias("share")
        )
    )
    # A node's rank is a scalar base rank shared by all nodes, plus its incoming contributions.
    node_count = max(node_metrics["nodes"], 1)
    base_rank = 1 / node_count
    contributions = nodes.limit(0).withColumn("received", lit(0.0))
    incoming_rank = expr("coalesce(received, 0D)")
    for _ in range(iterations):
        next_contributions = (
            transitions.join(contributions, "node", "left")
            .groupBy("candidate")
            .agg(F.sum((incoming_rank + base_rank) * col("share")))
            .toDF("node", "received")
        )
        contributions, metrics = materialize_with_metrics(
            next_contributions, total=F.sum("received")
        )
        base_rank = (1 - (metrics["total"] or 0.0)) / node_count
    return nodes.join(contributions, "node", "left").select(
        "node", (incoming_rank + base_rank).alias("rank")
    )
