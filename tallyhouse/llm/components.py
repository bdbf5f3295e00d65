"""Connected components: in-memory union-find within a task, and a distributed algorithm for edge tables of any size."""

from __future__ import annotations

from contextlib import ExitStack

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import join_dimension
from tallyhouse.sources.scratch import briefly_materialized, materialize


class UnionFind:
    """Disjoint sets over one task's nodes. Reduces any number of input edges to one output edge per node."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self._roots = np.arange(len(nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of the nodes at each pair of indices."""
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def smallest(self) -> np.ndarray:
        """Return the minimum node id in each node's component."""
        min_nodes = self._nodes.copy()
        np.minimum.at(min_nodes, self._roots, self._nodes)
        return min_nodes[self._roots]


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from the larger node to the smaller, dropping self-loops and duplicate rows."""
    oriented = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other", "moved"
    )
    return oriented.where("node > other").distinct()


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Keep each node's edge to its parent (smallest neighbour) and rewire its other edges to that parent.

    Then replace each edge's target with the target's own parent, if it has one (pointer jumping).
    """
    forest = parents.selectExpr("node", "lowest AS other", "false AS moved")
    non_parent_edges = join_dimension(edges, parents, "node", row_id="other").where(
        "other > lowest"
    )
    rewired = non_parent_edges.selectExpr("lowest AS node", "other", "true AS moved")
    joined = join_dimension(
        forest.union(rewired),
        parents.withColumnRenamed("node", "other"),
        "other",
        row_id="node",
    )
    return _orient_edges(
        joined.selectExpr(
            "node",
            "coalesce(lowest, other) AS other",
            "moved OR lowest IS NOT NULL AS moved",
        )
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), label each ``node`` with its smallest reachable node as ``component``.

    The smallest node of each component has no output row. The edge count never grows, and path lengths
    halve in each iteration. Adjacency lists are never collected: the smallest neighbour is an aggregate,
    and lookup joins are salted unless they are small enough to broadcast. Each iteration is materialized
    and releases the previous one.
    """
    with ExitStack() as stack:
        edges = stack.enter_context(
            briefly_materialized(
                _orient_edges(edges_df.withColumn("moved", F.lit(True)))
            )
        )
        while not edges.where("moved").isEmpty():
            with stack.pop_all() as previous_stack:
                min_neighbours = edges.groupBy("node").agg(
                    F.min("other").alias("lowest")
                )
                parents = previous_stack.enter_context(
                    briefly_materialized(min_neighbours)
                )
                edges = stack.enter_context(
                    briefly_materialized(_contract_edges(edges, parents))
                )
        return materialize(edges.selectExpr("node", "other AS component"))
