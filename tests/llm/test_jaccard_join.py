"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyroll.llm import queries, shingles
from tallyroll.llm.jaccard_join import JaccardJoin
from tallyroll.llm.rows import filter_by_keys
from tallyroll.scratch import materialize
from tests.comparison import get_sample_folder
from tests.llm.corpora import (
    DOCUMENTS,
    make_documents,
    reference_tokenize,
    generate_words,
    read_sample_column,
    substitute_words,
)
from tests.support import collect_sorted_rows, table


def shingle_set(text: str | None, length: int = 5) -> frozenset:
    words = reference_tokenize(text)
    return frozenset(
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    )


def links(shingle_sets: dict[int, frozenset], threshold: Fraction) -> list[tuple]:
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return [
        (a, b, n)
        for a, b, n in overlaps
        if n and n >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]


def components(texts: dict[int, str], join: JaccardJoin = JaccardJoin()) -> list[tuple]:
    shingle_sets = {
        doc_id: shingle_set(text, join.shingle_words) for doc_id, text in texts.items()
    }
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, _ in links(shingle_sets, join.threshold):
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = (
            {
                doc_id: low if root == high else root
                for doc_id, root in component_ids.items()
            }
            if low != high
            else component_ids
        )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate near-duplicates above and below the similarity threshold.

    Also includes a chain of overlapping texts, texts sharing a passage, exact duplicates and very short texts.
    """
    rng = random.Random(7)
    base_words = generate_words(1, 120)
    passage = generate_words(2, 90)
    chain_words = generate_words(3, 400)
    word_lists = [
        substitute_words(
            base_words, rng.sample(range(120), rng.randint(0, 5)), rng.choice("xyz")
        )
        for _ in range(70)
    ]
    word_lists += [chain_words[start : start + 60] for start in range(0, 340, 7)]
    word_lists += [
        passage + generate_words(100 + seed, rng.randint(5, 50)) for seed in range(50)
    ]
    word_lists += [generate_words(4, length) for length in (7, 8, 10, 13, 34, 44, 45)]
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\ttwo ",
        "one two one",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
    ]
    texts += map(" ".join, word_lists)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(block_rows=8),
        JaccardJoin(shingle_words=2, threshold=Fraction(9, 10), block_shingles=900),
    ],
)
def test_components_match_brute_force_when_groups_span_many_blocks(
    spark, nothing_is_small, join
):
    texts = dict(enumerate(make_near_duplicate_texts()))
    docs_df = materialize(make_documents(spark, texts.values()).repartition(3))
    assert collect_sorted_rows(join.components(docs_df).drop("copy_of")) == components(
        texts, join
    )


def test_pairs_match_brute_force_over_distinct_shingle_sets(spark):
    texts = make_near_duplicate_texts()
    min_id_by_shingles = {
        shingle_set(text): doc_id for doc_id, text in reversed([*enumerate(texts)])
    }
    actual = collect_sorted_rows(
        JaccardJoin(block_rows=16).pairs(make_documents(spark, texts))
    )
    assert [row[:3] for row in actual] == links(
        {doc_id: doc_shingles for doc_shingles, doc_id in min_id_by_shingles.items()},
        Fraction(3, 4),
    )
    assert min(row[3] for row in actual) == 0.75


def test_large_near_duplicate_group_skips_off_diagonal_tiles(spark, monkeypatch):
    original_multiply = JaccardJoin._multiply
    off_diagonal_counts = []

    def multiply_spy(join, matrix, off_diagonal_df, *args):
        off_diagonal_counts.append(off_diagonal_df.count())
        return original_multiply(join, matrix, off_diagonal_df, *args)

    monkeypatch.setattr(JaccardJoin, "_multiply", multiply_spy)
    # Each variant matches the original, which comes last, but few other variants. No substitution is unique.
    base_words = generate_words(1, 200)
    rng = random.Random(1)
    variants = [
        substitute_words(base_words, rng.sample(range(0, 200, 10), 5))
        for _ in range(2999)
    ]
    docs_df = make_documents(spark, map(" ".join, [*variants, base_words]))
    assert collect_sorted_rows(
        JaccardJoin(block_rows=100).components(docs_df).groupBy("component_id").count()
    ) == [(0, 3000)]
    assert off_diagonal_counts == [0]


def test_handles_null_and_duplicate_ids_long_texts_and_column_collisions(spark):
    long_doc_words = generate_words(5, 300_000)
    rows = [
        (None, "a b"),
        (None, "a b"),
        (-4, "a b"),
        (-4, "a b"),
        (2, "A B"),
        (3, None),
        (3, "c"),
        (5, None),
    ]
    rows += [
        (6, None),
        (8, " ".join(long_doc_words)),
        (9, " ".join(long_doc_words[:280_000])),
        (10, " ".join(long_doc_words[:200_000])),
    ]
    docs_df = table(spark, DOCUMENTS, rows).withColumns(
        {name: F.lit(7) for name in ("id", "component_id", "row")}
    )
    docs_df = docs_df.withColumn("unorderable", F.expr("map(1, 2)"))
    deduplicated_df = JaccardJoin().keep_one_per_group(materialize(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "component_id") == [
        (doc_id, 7) for doc_id in (None, None, -4, 3, 5, 6, 8, 10)
    ]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(make_documents(spark, [])).collect() == []


def test_dense_and_sparse_chunks_sum_to_exact_overlap_counts(monkeypatch):
    monkeypatch.setattr(shingles, "_CELLS_AT_ONCE", 500)
    texts = [text or "" for text in make_near_duplicate_texts()]
    left, right = (
        shingles.build_shingle_sets(pa.array(subset), 5)
        for subset in (texts[:100], texts[60:])
    )
    shingle_sets = [*map(shingle_set, texts)]
    np.testing.assert_equal(
        shingles.count_overlaps(left, right),
        [[len(a & b) for b in shingle_sets[60:]] for a in shingle_sets[:100]],
    )


def test_keys_above_limit_are_not_broadcast(spark, nothing_is_small, capsys):
    filtered_df = filter_by_keys(
        spark.range(5), spark.range(3), "left_anti", broadcast_keys=2
    )
    filtered_df.explain()
    assert "Broadcast" not in capsys.readouterr().out and collect_sorted_rows(
        filtered_df
    ) == [(3,), (4,)]


def test_query_matches_brute_force(spark):
    result_df = queries.near_duplicate_groups(spark, get_sample_folder("sf0.001")).drop(
        "copy_of"
    )
    assert collect_sorted_rows(result_df) == components(
        read_sample_column("documents", "text")
    )
