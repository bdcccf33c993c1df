"""Cluster near-duplicates into connected components, each identified by its minimum id."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from starmart.execution import materialize
from starmart.operators.components import connected_components
from starmart.operators.skew import skew_aware_lookup

# Distributed graph contraction runs until fewer than this many edges (about 3 MB) remain.
EDGES_PER_TASK = 200_000


class UnionFind:
    """Vectorized union-find over ``range(size)``. The root of each set is its smallest member."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(compressed := self.roots[self.roots], self.roots):
                self.roots = compressed


def add_component_ids(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add each ``node``'s connected component over the edges (``a``, ``b``) and whether it is ``linked`` to another.

    ``component`` is a representative node, and ``component_id`` is the minimum ``first_id`` in the component.
    """
    components = connected_components(
        edges, _single_partition_components, edges_per_task
    )
    members = materialize(nodes.join(components, "node", "left")).withColumn(
        "linked", isnotnull("component")
    )
    linked = members.filter("linked")
    min_ids = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    isolated = members.filter("NOT linked").withColumns(
        {"component": col("node"), "component_id": col("first_id")}
    )
    return skew_aware_lookup(
        linked, min_ids, ["component"], spread_by=["node"]
    ).unionByName(isolated)


def _single_partition_components(edges: DataFrame) -> DataFrame:
    def label_components(table: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [table["a"].to_numpy(), table["b"].to_numpy()], return_inverse=True
        )
        union_find = UnionFind(len(nodes))
        union_find.link(*endpoints.reshape(2, -1))
        return pa.table({"node": nodes, "component": nodes[union_find.roots]})

    return (
        edges.coalesce(1)
        .groupBy()
        .applyInArrow(label_components, "node bigint, component bigint")
    )
