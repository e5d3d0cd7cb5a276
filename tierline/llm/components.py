"""Connected components, computed locally with NumPy or distributed with star contraction."""

import numpy as np
from pyspark.sql import DataFrame

from tierline.functions.frames import aggregate
from tierline.llm.corpus import materialize
from tierline.operators.lookup import join_lookup


def build_star_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge per non-root node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[children], nodes[root[children]]


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (end, as_node)")
    degrees = aggregate(
        endpoints.groupBy("end"), as_node="max(as_node)", degree="count(*)"
    )
    return degrees.filter("as_node = 1 AND degree > 1").count() == 0


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    """Add ``least``, the minimum neighbour below each edge's ``join_key`` endpoint, if any."""
    min_df = aggregate(edges.groupBy("node"), least="min(root)").withColumnRenamed(
        "node", join_key
    )
    return join_lookup(edges, min_df, [join_key], ["node", "root"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges with ``root < node``.

    The smallest node itself has no output row. Alternates the large-star and small-star steps of
    Kiveris et al., which halve long paths and never increase the edge count. No step collects a
    node's neighbours in memory, so components can be arbitrarily large.
    """
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        large_star_df = _with_min_neighbour(edges, "root").selectExpr(
            "node", "coalesce(least, root) AS root"
        )
        small_star_df = _with_min_neighbour(
            materialize(large_star_df, "links"), "node"
        ).selectExpr("IF(root = least, node, root) AS node", "least AS root")
        edges = materialize(small_star_df.distinct(), "links")
    return edges
