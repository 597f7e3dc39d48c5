"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from holdfast.sources.storage import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges `(a, b)` between integer nodes, map each `node` to its `root`, the smallest node in its component.

    Roots are omitted from the output. In each iteration, every node selects its smallest neighbour as its parent.
    Parent edges are shortcut to the grandparent, and all other edges are rewired to the parents of their endpoints,
    until every component is a star. Path lengths halve in each iteration. See Liu and Tarjan, "Simple concurrent
    connected components algorithms", 2022.
    """
    edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    ).where("node != root")
    edges = materialize(edges)
    while True:
        # Materialize the parents so they join as a plain table, which lets a skewed node's edges be split across tasks.
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        is_parent_edge = col("root") == col("parent")
        endpoints = when(is_parent_edge, col("node")).otherwise(
            col("parent")
        ), coalesce("above", "root")
        next_edges = joined.groupBy(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
        )
        next_edges = materialize(
            next_edges.agg(F.max(~is_parent_edge | isnotnull("above")).alias("changed"))
        )
        edges = next_edges.where("node != root").drop("changed")
        if next_edges.where("changed").isEmpty():
            return edges


def reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges `(src, dst)` to at most one `(node, root)` edge per node, preserving connectivity."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]
