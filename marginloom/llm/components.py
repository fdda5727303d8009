"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from marginloom.functions.expressions import named_columns
from marginloom.operators.joins import lookup
from marginloom.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each row of ``edges`` has a ``node`` and a smaller ``neighbor``. Each iteration hooks every node
    to its smallest neighbor and contracts the resulting trees; two iterations at least halve the
    node count. High-degree nodes only go through aggregations and joins that Spark can split.
    """
    edges = materialize(edges.distinct())
    roots = edges.selectExpr("node", "neighbor AS root").limit(0)
    while not edges.isEmpty():
        new_roots = _compress_paths(
            edges.groupBy("node").agg(*named_columns(root="min(neighbor)"))
        )
        roots = materialize(
            replace_with_roots(roots, "root", new_roots).unionByName(new_roots)
        )
        edges = materialize(
            replace_with_roots(
                replace_with_roots(edges, "node", new_roots), "neighbor", new_roots
            )
            .filter("node != neighbor")
            .selectExpr(
                "greatest(node, neighbor) AS node", "least(node, neighbor) AS neighbor"
            )
            .distinct()
        )
    return roots


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root."""
    joined = lookup(
        df, roots.selectExpr(f"node AS {column}", "root AS found_root"), column
    )
    return joined.withColumn(column, coalesce("found_root", column)).drop("found_root")


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Map every node in a forest to its root by pointer jumping, doubling the hops each pass."""
    parents = materialize(parents)
    while True:
        updated = materialize(
            replace_with_roots(
                parents.selectExpr("*", "root AS before"), "root", parents
            )
        )
        if updated.filter("root != before").isEmpty():
            return parents
        parents = updated.select("node", "root")


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a task-local union-find forest, in place.

    Every element of ``roots`` points to the smallest member of its component.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
