"""Connected components: in memory for small graphs within a task, or distributed on Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.workspace import Workspace


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def find_connected_components(ws: Workspace, edges_df: DataFrame) -> DataFrame:
    """Reduce edges from a ``doc_id`` to a smaller ``root`` to one star graph per component.

    The result has one row per non-root node, with ``root`` set to its component's smallest node.
    Each iteration points a node to its grandparent and links its other parents to each other,
    which halves long chains. High-degree nodes only go through a map-side minimum and joins whose
    skewed partitions Spark can split.
    """
    while True:
        valid_edges_df = edges_df.select("doc_id", "root").filter("root < doc_id")
        edges_df = ws.table("edges", valid_edges_df.distinct())
        parents_df = ws.table(
            "parents", edges_df.groupBy("doc_id").agg(F.min("root").alias("parent"))
        )
        grandparents_df = parents_df.toDF("root", "grandparent")
        joined_df = edges_df.join(parents_df, "doc_id").join(
            grandparents_df, "root", "left"
        )
        if joined_df.filter("root != parent OR grandparent IS NOT NULL").isEmpty():
            return edges_df
        endpoints = "if(root = parent, doc_id, parent), coalesce(grandparent, root)"
        edges_df = joined_df.selectExpr(
            f"greatest({endpoints}) AS doc_id", f"least({endpoints}) AS root"
        )
