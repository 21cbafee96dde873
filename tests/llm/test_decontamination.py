"""Tests for benchmark overlap detection, checked against a brute-force comparison of item and document n-grams."""

import random
import re

import pytest

from tallyroll.llm import decontamination, queries
from tallyroll.llm.decontamination import Benchmark, SeedConfig
from tallyroll.schemas import LONG, TEXT, schema
from tallyroll.scratch import materialize
from tests.comparison import get_sample_folder
from tests.llm.corpora import (
    DOCUMENTS,
    collect_by_id,
    make_documents,
    generate_words,
    read_sample_column,
    substitute_words,
)
from tests.support import collect_sorted_rows, table

ITEMS = schema(item_id=LONG, text=TEXT)


def brute_force_contamination(text: str, items: list[str]) -> tuple:
    words = re.findall(r"[^\W_]+", text.lower())
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in enumerate(map(str.split, items)):
        width = min(len(item), 13)
        for item_start in range(len(item) - width + 1 if width >= 6 else 0):
            for doc_start in range(len(words) - width + 1):
                mismatches = sum(
                    a != b
                    for a, b in zip(
                        item[item_start : item_start + width],
                        words[doc_start : doc_start + width],
                    )
                )
                if mismatches <= 2 * (width == 13):
                    matched_positions.update(range(doc_start, doc_start + width))
                    matched_item_ids.add(item_id)
    return (
        bool(matched_positions),
        len(matched_positions),
        min(matched_positions, default=None),
        sorted(matched_item_ids),
    )


@pytest.mark.parametrize("seeds_per_pass", [60, 10_000])
def test_overlaps_match_brute_force(spark, nothing_is_small, seeds_per_pass):
    rng, items = random.Random(4), [
        generate_words(seed, length)
        for seed, length in enumerate([5, 6, 12, 13, 14, 25, 30])
    ]
    texts = []
    for seed in range(150):
        item = rng.choice(items)[rng.choice([0, 0, 3]) :]
        passage = substitute_words(
            item, rng.choices(range(len(item)), k=rng.randint(0, 6))
        )
        words = (
            generate_words(100 + seed, rng.randint(0, 9))
            + passage
            + generate_words(300 + seed, rng.randint(0, 9))
        )
        texts.append(rng.choice([" ", ", ", "!!\n"]).join(words).upper())
    items = [" ".join(item) for item in items]
    benchmark = Benchmark(
        table(spark, ITEMS, enumerate(items)), seeds_per_pass=seeds_per_pass
    )
    marked_df = benchmark.mark(make_documents(spark, texts))
    expected = [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(marked_df.drop("text")) == expected
    assert 30 < sum(row[1] for row in expected) < 120


def test_handles_edge_case_items_and_checks_duplicate_id_rows_independently(spark):
    passage = " ".join(generate_words(1, 20))
    null_id_passage = " ".join(generate_words(2, 20))
    items_df = table(
        spark,
        ITEMS,
        [
            (9, passage),
            (7, passage),
            (7, passage),
            (1, None),
            (2, ""),
            (None, null_id_passage),
        ],
    )
    docs_df = table(
        spark,
        DOCUMENTS,
        [(1, passage), (1, "clean"), (None, null_id_passage), (None, None)],
    )
    assert collect_sorted_rows(
        Benchmark(items_df).mark(docs_df).where("is_contaminated"), "doc_id", "item_ids"
    ) == [(None, []), (1, [7])]
    assert collect_sorted_rows(Benchmark(items_df).remove_from(docs_df)) == [
        (None, None),
        (1, "clean"),
    ]
    assert collect_sorted_rows(
        Benchmark(items_df.limit(0)).remove_from(docs_df)
    ) == collect_sorted_rows(docs_df)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask finds"):
        SeedConfig(masks=("######",))


def test_query_flags_all_verbatim_matches_without_python_udfs(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(
        decontamination, "materialize", lambda df: df.explain() or materialize(df)
    )
    marked_df = queries.benchmark_overlaps(spark, get_sample_folder("sf0.01"))
    marked_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    flag_by_id = collect_by_id(marked_df, "is_contaminated")
    items = read_sample_column("benchmark", "text", "sf0.01").values()
    texts = read_sample_column("documents", "text", "sf0.01")
    verbatim_match_ids = [
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    ]
    assert verbatim_match_ids and all(
        flag_by_id[doc_id] for doc_id in verbatim_match_ids
    )
    assert sum(flag_by_id.values()) <= 1.2 * len(verbatim_match_ids)
