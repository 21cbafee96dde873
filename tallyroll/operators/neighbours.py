"""Approximate nearest neighbours by cosine similarity, with a guaranteed tolerance and no all-pairs comparison.

Points are recursively partitioned around random pivots until every cell is small. Each point first searches
its own cell. It then searches the other cells whose upper bound on similarity exceeds its current k-th best
by more than the tolerance. No candidate is pruned for any other reason. The denser the data, the fewer
points need to search outside their own cell.

Vectors are sparse, stored as ascending `indices` and their `values`.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.joins import lookup_join
from tallyroll.operators.ranking import top_k
from tallyroll.operators.sizing import materialize_for_stats
from tallyroll.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Searching this many points costs about as much per query as shuffling the query to another cell.
CELL_SIZE = 4096

_MOST_PIVOTS = 256
_VISITORS_PER_BLOCK = 2048
# Allows for floating-point error in the bounds, which arccos amplifies near 1.
_MARGIN = 1e-6

# `bar` is the point's pruning threshold: cells whose similarity bound is below it are skipped.
_POINT = ("id", "indices", "values", "bar")
_POINT_TYPES = "id long, indices array<int>, values array<double>, bar double"


def _similarities(rows: pa.Table, columns: pa.Table) -> np.ndarray:
    """Compute pairwise dot products of two blocks of vectors, densifying only the dimensions that `columns` uses."""
    active_dims = np.unique(columns["indices"].combine_chunks().flatten().to_numpy())

    def to_dense(vectors: pa.Table) -> np.ndarray:
        index_lists = vectors["indices"].combine_chunks()
        indices = index_lists.flatten().to_numpy()
        values = vectors["values"].combine_chunks().flatten().to_numpy()
        row_indices = np.repeat(
            np.arange(len(index_lists)), index_lists.value_lengths().to_numpy()
        )
        is_active = np.isin(indices, active_dims)
        matrix = np.zeros((len(index_lists), len(active_dims)))
        matrix[
            row_indices[is_active], np.searchsorted(active_dims, indices[is_active])
        ] = values[is_active]
        return matrix

    return to_dense(rows) @ to_dense(columns).T


def _select_top_k(
    queries: pa.Table, candidates: pa.Table, similarity: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` candidate ids and similarities, excluding itself. Similarities are padded with -inf."""
    candidate_ids = np.pad(candidates["id"].to_numpy(), (0, k))
    scores = np.where(
        queries["id"].to_numpy()[:, None] == candidates["id"].to_numpy(),
        -np.inf,
        similarity,
    )
    scores = np.pad(scores, ((0, 0), (0, k)), constant_values=-np.inf)
    top_indices = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return candidate_ids[top_indices], np.take_along_axis(scores, top_indices, axis=1)


def _with_columns(table: pa.Table, keep_cols: tuple[str, ...], **columns) -> pa.Table:
    return pa.table({**{name: table[name] for name in keep_cols}, **columns})


def _assign_to_cells(
    points: pa.Table, pivots: pa.Table, k: int, jitter: float
) -> pa.Table:
    """Assign each point to its nearest pivot's cell. Jitter derived from the ids spreads identical points evenly."""
    similarity = _similarities(points, pivots)
    seeds = [
        (table["id"].to_numpy() % 1_000_003).astype(float) + 1
        for table in (points, pivots)
    ]
    nearest = (similarity + jitter * (np.sin(np.outer(*seeds)) * 1e4 % 1)).argmax(
        axis=1
    )
    pivot_similarity = similarity[np.arange(len(nearest)), nearest]
    # Pivots are also data points, so the k-th best pivot gives a lower bound on neighbour similarity.
    threshold = np.maximum(
        points["bar"].to_numpy(),
        _select_top_k(points, pivots, similarity, k)[1].min(axis=1),
    )
    cell = pivots["child"].take(nearest)
    slack = similarity.max(axis=1) - pivot_similarity
    return _with_columns(
        points, _POINT, bar=threshold, cell=cell, to_pivot=pivot_similarity, slack=slack
    )


def _route_to_child_cells(queries: pa.Table, cells: pa.Table) -> pa.Table:
    """Route each query to the child cells that may contain a point at or above its pruning threshold."""
    similarity = np.clip(_similarities(queries, cells), -1, 1)
    # Cap bound: a cell lies within a spherical cap around its pivot.
    cap_angle = np.arccos(np.clip(cells["farthest"].to_numpy(), -1, 1))
    cap_bound = np.cos(np.maximum(np.arccos(similarity) - cap_angle, 0))
    # Hyperplane bound: up to its slack, a cell lies beyond the bisector of its pivot and the query's nearest pivot.
    similarity_gap = (
        similarity.max(axis=1, keepdims=True) - similarity - cells["slack"].to_numpy()
    )
    pivot_distances = (
        np.sqrt(np.maximum(2 - 2 * _similarities(cells, cells), 0)) + _MARGIN
    )
    plane_bound = (
        1
        - (np.maximum(similarity_gap, 0) / pivot_distances[similarity.argmax(axis=1)])
        ** 2
        / 2
    )
    query_indices, cell_indices = np.nonzero(
        np.minimum(cap_bound, plane_bound) + _MARGIN
        >= queries["bar"].to_numpy()[:, None]
    )
    target_cells = cells.select(["child", "size"]).take(cell_indices)
    return _with_columns(
        queries.take(query_indices),
        (*_POINT, "home"),
        cell=target_cells["child"],
        size=target_cells["size"],
    )


def _search(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    peers, similarities = _select_top_k(
        queries, candidates, _similarities(queries, candidates), k
    )
    offsets = np.arange(len(peers) + 1, dtype=np.int32) * k
    results = {"peers": peers, "similarities": similarities}
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, matrix.ravel())
        for name, matrix in results.items()
    }
    return _with_columns(queries, (*_POINT, "cell"), **list_columns)


def _cogroup_by_cell(
    queries: DataFrame,
    candidates: DataFrame,
    func: Callable[..., pa.Table],
    columns: str,
    *args,
) -> DataFrame:
    """Split each cell's queries, which are unbounded, into blocks and apply `func` to each with the cell's candidates."""
    block_counts = materialize_for_stats(
        queries.groupBy("cell").agg(
            F.expr(f"ceil(count(*) / {_VISITORS_PER_BLOCK}) AS blocks")
        )
    )
    left = lookup_join(queries, block_counts, "cell", spread_by=["id"]).withColumn(
        "block", F.expr("pmod(xxhash64(id), blocks)")
    )
    right = candidates.join(block_counts, "cell").withColumn(
        "block", F.expr("explode(sequence(0L, blocks - 1))")
    )

    def process_block(query_block: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        # Sort the candidates so that tie-breaking is deterministic across task retries.
        return func(query_block, cell_candidates.sort_by("id"), *args)

    grouped = [df.toDF(*df.columns).groupBy("cell", "block") for df in (left, right)]
    return grouped[0].cogroup(grouped[1]).applyInArrow(process_block, columns)


@dataclass(frozen=True)
class _PartitionTree:
    """`points` holds each point with its leaf `cell`; `splits` holds the split cells and their children per depth."""

    points: DataFrame
    splits: list[DataFrame]


def _build_tree(points: DataFrame, k: int, cell_size: int) -> _PartitionTree:
    leaf_points, splits = [], []
    sizes = materialize_for_stats(
        points.groupBy("cell").agg(F.expr("count(*) AS size"))
    )
    needs_split = f"(size > {cell_size} OR cell = '')"
    while not splits or not sizes.filter(needs_split).isEmpty():
        points = lookup_join(points, sizes, "cell", spread_by=["id"])
        depth = len(splits)
        leaf_points.append(points.filter(f"NOT {needs_split}").select(*_POINT, "cell"))
        points_to_split = points.filter(needs_split)
        pivots = materialize_for_stats(
            top_k(
                points_to_split,
                [F.xxhash64("id", F.lit(depth)), "id"],
                max(_MOST_PIVOTS, k + 2),
                ["cell"],
            )
            .filter(f"position <= greatest({k + 2}, 4 * size / {cell_size})")
            .selectExpr(
                "cell",
                "concat(cell, '/', position) AS child",
                "id",
                "indices",
                "values",
            )
        )
        # Jitter increases with depth until any cell can be split, which guarantees termination.
        schema = f"{_POINT_TYPES}, cell string, to_pivot double, slack double"
        points = materialize(
            _cogroup_by_cell(
                points_to_split,
                pivots,
                _assign_to_cells,
                schema,
                k,
                10.0 ** (depth - 9),
            )
        )
        cell_stats = points.groupBy(F.col("cell").alias("child")).agg(
            F.expr("count(*) AS size"),
            F.expr("min(to_pivot) AS farthest"),
            F.expr("max(slack) AS slack"),
        )
        splits.append(materialize(pivots.join(cell_stats, "child")))
        sizes = splits[-1].selectExpr("child AS cell", "size")
    return _PartitionTree(
        reduce(DataFrame.union, leaf_points, points.select(*_POINT, "cell")), splits
    )


def _descend(queries: DataFrame, splits: list[DataFrame], cell_size: int) -> DataFrame:
    """Return the leaf cells that each query must search, excluding its own."""
    leaf_queries = []
    for cells in splits:
        routed = materialize(
            _cogroup_by_cell(
                queries,
                cells,
                _route_to_child_cells,
                f"{_POINT_TYPES}, home string, cell string, size long",
            )
        )
        leaf_queries.append(routed.filter(f"size <= {cell_size} AND cell <> home"))
        queries = routed.filter(f"size > {cell_size}")
    return reduce(DataFrame.union, leaf_queries)


def find_nearest_neighbours(
    vectors: DataFrame, k: int, tolerance: float = 0.0, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return the `k` nearest neighbours of each `id` as `peer`, with their `position` and exact `similarity`.

    At each rank, the similarity is at most `tolerance` below that of an exhaustive search.
    """
    if not 0 < k < cell_size:
        raise ValueError("k must be positive and less than cell_size")
    points = vectors.selectExpr(
        "*", "sqrt(aggregate(values, 0D, (so_far, x) -> so_far + x * x)) AS norm"
    ).selectExpr(
        "id",
        "indices",
        "transform(values, x -> x / norm) AS values",
        "-1D AS bar",
        "'' AS cell",
    )
    tree = _build_tree(points, k, cell_size)
    schema = (
        f"{_POINT_TYPES}, cell string, peers array<long>, similarities array<double>"
    )
    results = materialize(
        _cogroup_by_cell(tree.points, tree.points, _search, schema, k)
    )
    threshold_expr = (
        f"greatest(bar, array_min(similarities) + {float(tolerance)}D) AS bar"
    )
    pending_queries = results.selectExpr(
        "id", "indices", "values", threshold_expr, "cell AS home", "'' AS cell"
    )
    pending_queries = pending_queries.filter(
        f"array_min(similarities) + {float(tolerance)}D < 1 - 1E-12"
    )
    results = results.union(
        _cogroup_by_cell(
            _descend(pending_queries, tree.splits, cell_size),
            tree.points,
            _search,
            schema,
            k,
        )
    )
    pairs = results.selectExpr(
        "id", "inline(arrays_zip(peers, similarities)) AS (peer, similarity)"
    )
    return top_k(
        pairs.filter("similarity > -2"), [F.desc("similarity"), "peer"], k, ["id"]
    )
