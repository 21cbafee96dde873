"""Distributed connected components.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), so the number of iterations is logarithmic in the path length. Before each iteration, every
task contracts the edges in its own partition, which resolves most small components immediately.
"""

import itertools
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.joins import lookup_join
from tallyroll.operators.sizing import materialize_for_stats
from tallyroll.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CONTRACTION = 100


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the given edges with edges from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_leaf = nodes != nodes[root]
    return nodes[is_leaf], nodes[root][is_leaf]


def _contract_batches(batches):
    while chunk := list(itertools.islice(batches, _BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(chunk)
        yield pa.record_batch(
            list(contract_to_stars(edges[0].to_numpy(), edges[1].to_numpy())),
            names=["node", "root"],
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return lookup_join(
        edges, materialize_for_stats(min_neighbours), "root", "left"
    ).selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materialize_for_stats(
        edges.groupBy("node").agg(F.min("root").alias("least"))
    )
    relinked = (
        lookup_join(edges, min_neighbours, "node")
        .filter("root <> least")
        .select("root", "least")
    )
    return min_neighbours.union(relinked).toDF("node", "root")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the edges form disjoint stars: no node has two roots and no root has an outgoing edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, points)"
    )
    vertex_states = endpoints.groupBy("vertex").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS is_unsettled")
    )
    return vertex_states.filter("is_unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges as two bigint columns, return each non-isolated `node` and its component's smallest node as `root`."""
    while True:
        edges = materialize(
            edges.distinct()
            .mapInArrow(_contract_batches, "node long, root long")
            .distinct()
        )
        if _has_converged(edges):
            return edges.union(edges.selectExpr("root AS node", "root").distinct())
        edges = _small_star(materialize(_large_star(edges)))
