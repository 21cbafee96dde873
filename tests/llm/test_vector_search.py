"""Tests comparing approximate nearest neighbour search with brute-force search."""

import numpy as np
import pytest

from tallyroll.llm import queries
from tallyroll.llm.proximity_graph import NO_EDGE, prune_neighbours
from tallyroll.llm.vector_search import VectorIndex
from tallyroll.scratch import materialize
from tests.comparison import get_sample_folder
from tests.llm.corpora import read_sample_column
from tests.support import collect_sorted_rows


def measure_recall(results: list[tuple], vectors: dict[int, list[float]]) -> float:
    """Return recall@10, asserting that each query has ten sorted results with correct distances."""
    ids = np.array([*vectors])
    matrix = np.array([*vectors.values()], float)
    hits = []
    for query_id in ids[ids % 100 == 0]:
        distances = dict(zip(ids, np.linalg.norm(matrix - vectors[query_id], axis=1)))
        rows = [row for row in results if row[0] == query_id]
        assert [rank for _, rank, _, _ in rows] == [*range(1, 11)]
        assert [row[3] for row in rows] == pytest.approx(
            [distances[row[2]] for row in rows], rel=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (row[3], row[2]))
        true_neighbours = sorted(
            set(ids) - {query_id}, key=lambda vec_id: (distances[vec_id], vec_id)
        )[:10]
        hits += [row[2] in true_neighbours for row in rows]
    return np.mean(hits)


def test_nearest_embeddings_query_has_high_recall(spark):
    results = collect_sorted_rows(
        queries.nearest_embeddings(spark, get_sample_folder("sf0.1"))
    )
    assert (
        measure_recall(results, read_sample_column("embeddings", "embedding", "sf0.1"))
        >= 0.97
    )


def test_sharded_index_has_high_recall_with_duplicates_and_dense_cluster(
    spark, nothing_is_small
):
    matrix = np.random.default_rng(0).normal(size=(4500, 24))
    matrix[:1500], matrix[1500:3000] = (
        matrix[0],
        matrix[1500] + 1e-3 * matrix[1500:3000],
    )
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = materialize(
        spark.createDataFrame(vectors.items(), "vec_id long, embedding array<double>")
    )
    index = VectorIndex.build(vectors_df, shard_rows=1500)
    query_df = vectors_df.filter("vec_id % 100 = 0")
    result_df = materialize(index.search(query_df, block_rows=20))
    assert index.nodes.selectExpr(
        "count(DISTINCT shard)", "sum(size(ids))"
    ).first() == (3, 4500)
    assert index.recall(query_df, result_df) == pytest.approx(
        recall := measure_recall(collect_sorted_rows(result_df), vectors)
    )
    assert recall >= 0.97


def test_search_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [1.0, 2.0]),
        (-3, [1.0, -2.0]),
        (9, [1.0, 0.0]),
        (9, [0.5, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    bad_dimension_or_id_rows = [(30, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    rows = [*valid_rows, *enumerate(invalid_vectors, 20), *bad_dimension_or_id_rows]
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors_df = vectors_df.selectExpr(
        "*", "'x' AS id", "'y' AS vector", "'z' AS shard"
    )
    result_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 20")
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 9, 0.0),
        (0, 2, -3, 2.0),
        (0, 3, 7, 2.0),
    ]
    assert VectorIndex.build(vectors_df.limit(0)).search(vectors_df).collect() == []


@pytest.mark.parametrize(
    ("relaxation", "kept"), [(1.0, [1, 3, NO_EDGE]), (1.2, [1, 3, 4])]
)
def test_pruning_keeps_diverse_edges_and_relaxation_adds_long_range_edges(
    relaxation, kept
):
    points = np.array([[0.0], [1.0], [2.0], [-3.0], [10.0]])
    assert prune_neighbours(
        points, np.array([0]), np.array([[4, 3, NO_EDGE, 2, 1]]), 3, relaxation
    ).tolist() == [kept]
