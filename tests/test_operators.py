"""Tests for the core operators against brute-force reference results and on skewed data."""

import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from math import floor

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyroll.functions.money import mean_multiple_in_cents
from tallyroll.functions.months import month_range, shift_month
from tallyroll.operators import components, neighbours, ranking
from tallyroll.operators.joins import skew_join, lookup_join
from tallyroll.operators.ranking import number_by_ranges, number_rows, rank_groups
from tallyroll.operators.sizing import get_broadcast_threshold, is_small
from tallyroll.operators.survivors import first_per_key, last_per_key
from tallyroll.schemas import LONG, TEXT, TOTAL, schema
from tallyroll.scratch import materialize
from tests import support
from tests.support import collect_sorted_rows, table


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which half the rows have key 0 and some have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 11 = 0 THEN NULL ELSE id % 97 END AS key"
    )
    return materialize(spark.range(4000).selectExpr("id", key_expr, "id % 3 AS value"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, nothing_is_small, how):
    lookup_df = spark.range(120).selectExpr("int(id % 60) AS key", "id AS name")
    assert collect_sorted_rows(
        lookup_join(skewed, lookup_df, "key", how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_salted_lookup_join_spreads_hot_key_across_partitions(
    spark, skewed, nothing_is_small
):
    with support.settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined = lookup_join(skewed, spark.range(97).toDF("key"), "key")
        partition_sizes = Counter(
            row[0] for row in joined.select(F.spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < 0.2 * partition_sizes.total()


def test_skew_join_spreads_right_side_hot_key_across_partitions(
    spark, skewed, nothing_is_small
):
    left_df = spark.range(300).selectExpr("id % 100 AS key", "id AS tag")
    with support.settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        rows = collect_sorted_rows(
            skew_join(left_df, skewed, "key").withColumn("task", F.spark_partition_id())
        )
    assert [row[:-1] for row in rows] == collect_sorted_rows(
        left_df.join(skewed, "key")
    )
    assert max(Counter(row[-1] for row in rows).values()) < 0.2 * len(rows)


def test_is_small_requires_input_files_within_broadcast_threshold(spark, skewed):
    assert is_small(skewed.groupBy("key").count())
    assert not is_small(spark.range(1))
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert get_broadcast_threshold(spark) == 1024
        assert not is_small(skewed)


@pytest.mark.parametrize("within", [[], ["key"]])
def test_range_partitioned_numbering_matches_window_row_number(
    skewed, nothing_is_small, within
):
    order_by = [F.desc("value"), "id"]
    expected = skewed.withColumn(
        "position", F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    for rank_fn in (number_by_ranges, number_rows, rank_groups):
        assert collect_sorted_rows(
            rank_fn(skewed, order_by, within)
        ) == collect_sorted_rows(expected)


def test_number_rows_splits_oversized_group_across_tasks(
    skewed, nothing_is_small, monkeypatch
):
    assert set(number_rows(skewed, ["id"], ["key"]).inputFiles()) == set(
        skewed.inputFiles()
    )
    monkeypatch.setattr(ranking, "_SMALL_GROUP", 100)
    materialized_files = number_rows(skewed, ["id"], ["key"]).inputFiles()
    partitioned_df = skewed.sparkSession.read.schema("key long, _serial long").parquet(
        *materialized_files
    )
    assert (
        partitioned_df.where("key = 0 AND _serial IS NOT NULL")
        .select("_metadata.file_path")
        .distinct()
        .count()
        > 1
    )


def test_small_table_stays_broadcast_under_adaptive_execution(spark, skewed, capsys):
    with support.settings(
        spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "1b"}
    ):
        joined = lookup_join(skewed, skewed.groupBy("key").count(), "key")
        joined.collect()
    joined.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_deduplication_respects_sort_order_and_preserves_nulls(spark):
    df = table(
        spark,
        schema(key=LONG, at=LONG, value=TEXT),
        [(1, 2, None), (1, None, "z"), (1, 1, "a"), (2, 5, "b")],
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], ["at"])) == [
        (1, None, "z"),
        (2, 5, "b"),
    ]
    assert collect_sorted_rows(last_per_key(df, ["key"], ["at"])) == [
        (1, 2, None),
        (2, 5, "b"),
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**27), 10**27), st.integers(1, 10**13)),
        min_size=30,
        max_size=30,
    ),
    st.sampled_from([10, 2.5, Fraction(1, 3)]),
)
def test_cutoff_is_exact_multiple_of_mean_floored_to_cents(spark, sums, factor):
    df = table(
        spark,
        schema(total=TOTAL, count=LONG),
        [(f"{cents}E-2", count) for cents, count in sums],
    )
    cutoffs = [
        row[0]
        for row in df.select(mean_multiple_in_cents("total", "count", factor)).collect()
    ]
    assert cutoffs == [
        Decimal(f"{floor(Fraction(factor) * cents / count)}E-2")
        for cents, count in sums
    ]


def test_month_arithmetic_crosses_year_boundaries():
    assert month_range("2023-11", "2024-02") == [
        "2023-11",
        "2023-12",
        "2024-01",
        "2024-02",
    ]
    assert month_range("2024-02", "2024-01") == []
    assert shift_month("2024-01", -1) == "2023-12"
    with pytest.raises(ValueError, match="yyyy-MM"):
        shift_month("2024-1", 1)


def test_connected_components_handles_long_chain_star_and_self_loops(
    spark, nothing_is_small
):
    chain = random.Random(3).sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
        (7, 7),
    ]
    result = components.connected_components(
        table(spark, schema(one=LONG, other=LONG), edges * 2)
    )
    star = [*range(1000, 1200), 2000]
    assert collect_sorted_rows(result) == [
        *((node, -150) for node in sorted(chain)),
        *((node, 1000) for node in star),
    ]


def make_edge_case_vectors() -> np.ndarray:
    """Return random sparse vectors, of which a third are identical and two are orthogonal to all others."""
    matrix = np.random.default_rng(5).dirichlet(np.full(12, 0.3), 450)
    matrix[matrix < 0.02] = 0
    matrix[:, -2:] = 0
    matrix[:, 0] += 0.01
    matrix[:150] = matrix[0]
    matrix[-2:] = np.eye(12)[-2:]
    return matrix


@pytest.mark.parametrize(
    ("count", "tolerance", "cell_size"),
    [(450, 0.0, 40), (450, 0.02, 100), (3, 0.0, 40)],
)
def test_nearest_neighbours_match_brute_force_within_tolerance(
    spark, monkeypatch, count, tolerance, cell_size
):
    monkeypatch.setattr(neighbours, "_MOST_PIVOTS", 12)
    monkeypatch.setattr(neighbours, "_VISITORS_PER_BLOCK", 64)
    matrix = make_edge_case_vectors()[-count:]
    rows = [
        (index, np.flatnonzero(row).tolist(), row[row > 0].tolist())
        for index, row in enumerate(matrix)
    ]
    vectors = materialize(
        spark.createDataFrame(rows, "id long, indices array<int>, values array<double>")
    )
    result = neighbours.find_nearest_neighbours(
        vectors, 5, tolerance, cell_size
    ).toPandas()

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    sorted_similarities = -np.sort(-(similarities - 3 * np.eye(count)), axis=1)
    assert (
        len(result)
        == len(result[["id", "peer"]].drop_duplicates())
        == count * min(5, count - 1)
    )
    assert (result.id != result.peer).all()
    np.testing.assert_allclose(
        result.similarity, similarities[result.id, result.peer], atol=1e-12
    )
    assert (
        result.similarity
        >= sorted_similarities[result.id, result.position - 1] - tolerance - 1e-9
    ).all()
