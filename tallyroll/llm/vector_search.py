"""Approximate nearest neighbor search by Euclidean distance, with one robust-pruned proximity graph per shard.

Rows are hash-partitioned by id, so shards stay balanced regardless of how the vectors cluster. The index is a
regular table with one row per node. Each block of queries searches every shard, and Spark merges the results.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.proximity_graph import NO_EDGE, Graph, build_graph
from tallyroll.llm.segments import lengths_to_bounds, concat_ranges, run_bounds
from tallyroll.operators.joins import lookup_join
from tallyroll.operators.ranking import top_k
from tallyroll.operators.sizing import get_shuffle_parallelism
from tallyroll.scratch import materialize

_Finder = Callable[[Graph, np.ndarray], tuple[np.ndarray, np.ndarray]]

_NODE_SCHEMA = """dimensions int, shard long, node int,
            ids array<long>, vector array<double>, edges array<int>, is_entry boolean"""
_IS_VALID_VECTOR = "id IS NOT NULL AND exists(vector, x -> x <> 0) AND forall(vector, x -> abs(x) < double('inf'))"


def _group_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, group_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Assign valid vectors to a `group` of about `group_rows` of equal dimension. Also return `groups` per dimension."""
    typed_df = df.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")
    ).toDF("id", "vector")
    vectors_df = (
        typed_df.filter(_IS_VALID_VECTOR)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    vectors_df = materialize(vectors_df.withColumn("dimensions", F.size("vector")))
    group_counts_df = materialize(
        vectors_df.groupBy("dimensions").agg(
            F.expr(f"ceil(count(*) / {group_rows}) AS groups")
        )
    )
    joined_df = lookup_join(vectors_df, group_counts_df, "dimensions", spread_by=["id"])
    return (
        joined_df.withColumn("group", F.expr("pmod(xxhash64(id), groups)")),
        group_counts_df,
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _find_nearest_rows(
    queries: pa.Table, nodes: pa.Table, find_candidates: _Finder, k: int
) -> pa.Table:
    """Return each query's `k` nearest rows among the nodes from `find_candidates`, excluding self-matches."""
    nodes = nodes.sort_by("node")
    graph = Graph(
        _to_matrix(nodes["vector"]),
        _to_matrix(nodes["edges"]),
        np.flatnonzero(nodes["is_entry"].to_numpy()),
    )
    candidates, squared_distances = find_candidates(
        graph, _to_matrix(queries["vector"])
    )
    query_indices, positions = np.nonzero(candidates != NO_EDGE)
    id_lists = nodes["ids"].combine_chunks()
    candidates = candidates[query_indices, positions]
    lengths = id_lists.value_lengths().to_numpy()
    # Rows at the same node tie on distance, so only the node's smallest ids can reach the top k.
    counts = np.minimum(lengths[candidates], k + 1)
    ids = id_lists.flatten().to_numpy()[
        concat_ranges(lengths_to_bounds(lengths)[candidates], counts)
    ]
    query_ids = queries["id"].to_numpy()[query_indices].repeat(counts)
    distances = np.sqrt(squared_distances[query_indices, positions]).repeat(counts)
    order = np.lexsort([ids, distances, query_ids])
    order = order[ids[order] != query_ids[order]]
    top_indices = order[concat_ranges(0, np.diff(run_bounds(query_ids[order]))) < k]
    return pa.table(
        {
            "query_id": query_ids[top_indices],
            "id": ids[top_indices],
            "distance": distances[top_indices],
        }
    )


@dataclass(frozen=True)
class VectorIndex:
    """A table of graph nodes, which can be saved and loaded like any other, plus the column names used by queries.

    Both building and searching skip rows with a null id, or with a vector that is null, empty, all zeros or has
    a null or non-finite component. Duplicate ids keep the vector that sorts last. Vectors are compared only
    with others of the same dimension. Other columns are ignored, and empty input gives an empty result.
    """

    nodes: DataFrame
    id_column: str = "vec_id"
    vector_column: str = "embedding"

    @staticmethod
    def build(
        df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        shard_rows: int = 4096,
        degree: int = 32,
        beam_width: int = 64,
        relaxation: float = 1.2,
    ) -> "VectorIndex":
        """Build an index over all valid rows. Identical vectors share a node."""

        def index_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("id")
            points, row_to_point = np.unique(
                _to_matrix(shard["vector"]), axis=0, return_inverse=True
            )
            order = np.random.default_rng(0).permutation(len(points))
            graph = build_graph(points[order], degree, beam_width, relaxation)
            row_to_node = np.argsort(order)[row_to_point]
            ids = shard["id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
            node_ids = np.arange(len(points), dtype=np.int32)
            return pa.table(
                {
                    "dimensions": shard["dimensions"][: len(points)],
                    "shard": shard["group"][: len(points)],
                    "node": node_ids,
                    "ids": pa.ListArray.from_arrays(
                        lengths_to_bounds(np.bincount(row_to_node)), ids
                    ),
                    "vector": _to_list_array(graph.points),
                    "edges": _to_list_array(graph.edges),
                    "is_entry": np.isin(node_ids, graph.entries),
                }
            )

        vectors_df, _ = _group_valid_vectors(df, id_column, vector_column, shard_rows)
        # Shards are small but compute-heavy, so AQE must not coalesce their partitions by size.
        shards_df = vectors_df.repartition(
            4 * get_shuffle_parallelism(df.sparkSession), "dimensions", "group"
        )
        nodes_df = materialize(
            shards_df.groupBy("dimensions", "group").applyInArrow(
                index_shard, _NODE_SCHEMA
            )
        )
        return VectorIndex(nodes_df, id_column, vector_column)

    def _ask(
        self, queries_df: DataFrame, find_candidates: _Finder, k: int, block_rows: int
    ) -> DataFrame:
        def search_shard(query_block: pa.Table, nodes: pa.Table) -> pa.Table:
            if not len(query_block) or not len(nodes):
                return pa.schema(
                    {"query_id": pa.int64(), "id": pa.int64(), "distance": pa.float64()}
                ).empty_table()
            return _find_nearest_rows(query_block, nodes, find_candidates, k)

        queries_df, block_counts_df = _group_valid_vectors(
            queries_df, self.id_column, self.vector_column, block_rows
        )
        last_shard_df = materialize(
            self.nodes.groupBy("dimensions").agg(F.max("shard").alias("last_shard"))
        )
        query_side = lookup_join(
            queries_df, last_shard_df, "dimensions", spread_by=["id"]
        )
        query_side = query_side.selectExpr(
            "dimensions",
            "explode(sequence(0L, last_shard)) AS shard",
            "group",
            "id",
            "vector",
        )
        index_side = lookup_join(
            self.nodes, block_counts_df, "dimensions", spread_by=["shard", "node"]
        )
        index_side = index_side.withColumn(
            "group", F.expr("explode(sequence(0L, groups - 1))")
        )
        keys = ("dimensions", "shard", "group")
        num_partitions = get_shuffle_parallelism(queries_df.sparkSession)
        query_side, index_side = (
            side.toDF(*side.columns).repartition(num_partitions, *keys).groupBy(*keys)
            for side in (query_side, index_side)
        )
        candidates_df = query_side.cogroup(index_side).applyInArrow(
            search_shard, "query_id long, id long, distance double"
        )
        nearest_df = top_k(candidates_df, ["distance", "id"], k, ["query_id"])
        return nearest_df.selectExpr("query_id", "position AS rank", "id", "distance")

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        beam_width: int = 96,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return each query's approximate `k` nearest neighbors, excluding its own id: `query_id`, `rank`, `id`, `distance`.

        Distances are exact, in double precision, and ties go to the smaller id. A larger `beam_width` improves recall.
        """
        search_width = max(beam_width, k + 1)
        return self._ask(
            queries_df,
            lambda graph, query_vectors: graph.search(query_vectors, search_width),
            k,
            block_rows,
        )

    def recall(
        self, queries_df: DataFrame, results_df: DataFrame, k: int = 10
    ) -> float:
        """Compute recall@k of the `search` results in `results_df` against an exact brute-force search."""

        def search_brute_force(
            graph: Graph, query_vectors: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            squared_distances = np.array(
                [((graph.points - query) ** 2).sum(axis=1) for query in query_vectors]
            )
            cutoff = np.sort(squared_distances, axis=1)[:, : k + 1].max(
                axis=1, keepdims=True
            )
            return (
                np.where(
                    squared_distances <= cutoff, np.arange(len(graph.points)), NO_EDGE
                ),
                squared_distances,
            )

        exact_df = self._ask(queries_df, search_brute_force, k, block_rows=512)
        hits_df = exact_df.join(
            results_df.selectExpr("query_id", "id", "1 AS hit"),
            ["query_id", "id"],
            "left",
        )
        return hits_df.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]
