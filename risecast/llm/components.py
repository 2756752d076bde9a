"""Distributed connected components for graphs of any size.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Each step is a min aggregation and a join, so adjacency lists are
never collected and the number of edges never grows.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risecast.operators.groups import join_lookup
from risecast.sources.scratch import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves have no row. Each iteration is materialized, so losing an executor only
    recomputes one iteration.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    while True:
        edges = materialize(edges.filter("node != root").distinct(), "edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def reduce_to_spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce one task's edges (a 2 x N array) to at most one per node, pointing to its root."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    stars = np.stack([nodes, nodes[root]])
    return stars[:, stars[0] != stars[1]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest one. Roots are skewed join keys."""
    parents = materialize(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "onward"
    )
    joined = join_lookup(edges, parents, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(new_node.alias("node"), F.col("least").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_greater", "end")
    )
    is_inner = (F.sum("is_greater") > 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
