"""Distributed connected components for graphs of any size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.corpus import checkpoint_and_free_shuffles


def connected_components(edges: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Return each ``node`` in the ``node, root`` edge list with its smallest reachable ``root``.

    Each iteration hash-partitions the edges into bounded groups, contracts each group into stars
    rooted at its smallest nodes, then points each node at its root's root. These are the small-star
    and large-star steps of Kiveris et al. (2014), so even long chains converge in few iterations.
    """
    edges = checkpoint_and_free_shuffles(edges.select("node", "root"))
    n_edges = edges.count()
    while True:
        group_id = F.pmod(F.xxhash64("node"), F.lit(1 + n_edges // links_per_task))
        groups = edges.groupBy(group_id.alias("group"))
        stars = checkpoint_and_free_shuffles(
            groups.applyInArrow(_contract_to_stars, "node long, root long")
        )
        if n_edges < links_per_task:
            return stars
        min_root = F.min("root").alias("next")
        max_root = F.max("root").alias("last")
        roots = checkpoint_and_free_shuffles(
            stars.groupBy("node").agg(min_root, max_root)
        )
        # Every root also appears as a node, so this inner join drops no rows.
        joined = stars.join(roots.withColumnRenamed("node", "root"), "root")
        if (
            roots.filter("next < last").isEmpty()
            and joined.filter("next < root").isEmpty()
        ):
            return stars.distinct()
        edges = checkpoint_and_free_shuffles(
            joined.select("node", F.col("next").alias("root")).distinct()
        )
        n_edges = edges.count()


def find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the component root of each node ``0..n_nodes-1``, computed within a single task."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"], edges["root"]]), return_inverse=True
    )
    roots = find_component_roots(
        endpoints[: len(edges)], endpoints[len(edges) :], len(nodes)
    )
    return pa.table({"node": nodes, "root": nodes[roots]})
