"""Detect benchmark contamination in training documents using spaced seeds and only built-in Spark functions.

A mask selects some word positions in a span of text, and a seed is the hash of the selected words. For any allowed
set of substitutions in a window, at least one mask placement avoids them all, so joining on seeds finds every
overlap. Each candidate match is then verified word by word.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.rows import MAX_BROADCAST_KEYS, filter_by_keys
from tallyroll.llm.tasks import temp_column_name, sanitize_text, with_struct_fields
from tallyroll.operators.joins import skew_join
from tallyroll.scratch import materialize


@dataclass(frozen=True)
class SeedConfig:
    """Spaced seed settings. An overlap is `window` consecutive item words with at most `substitutions` mismatches.

    In a mask, `#` selects a word and `-` skips one. Mask sets that could miss an overlap raise a ValueError.
    Items shorter than the window must match exactly and in full, and items shorter than every mask never match.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("######", "##--#-#--##")

    def __post_init__(self):
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"No mask finds a window in which the words at {changed} are substituted."
                )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


def _word_hashes(text_column: str) -> Column:
    """Hash each lowercased run of letters and digits, so that matching ignores punctuation and whitespace."""
    words = F.regexp_extract_all(
        sanitize_text(text_column), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.transform(words, lambda word: F.xxhash64(F.lower(word)))


def _extract_seeds(texts: DataFrame, config: SeedConfig) -> DataFrame:
    """Explode `words` into one row per `seed`, with its start position in `at`."""
    seed_exprs = ", ".join(
        f"IF(at + {len(mask)} <= size(words), "
        f"xxhash64({mask_index}, {', '.join(f'get(words, at + {offset})' for offset in _mask_offsets(mask))}), NULL)"
        for mask_index, mask in enumerate(config.masks)
    )
    # posexplode_outer stops the optimizer from inferring a non-empty filter that would tokenize each text twice.
    positions = texts.selectExpr("*", "posexplode_outer(words) AS (at, word)").drop(
        "word"
    )
    return positions.selectExpr(
        "*", f"stack({len(config.masks)}, {seed_exprs}) AS seed"
    )


def _seed_context_exprs(config: SeedConfig) -> list[str]:
    """Build SQL for `around`, the words in any window containing the seed, and `lead`, the seed's offset in them."""
    lead_expr = f"least(at, {config.window - min(map(len, config.masks))})"
    return [
        f"slice(words, at - {lead_expr} + 1, {lead_expr} + {config.window}) AS around",
        f"{lead_expr} AS lead",
    ]


def _extract_benchmark_seeds(items: DataFrame, config: SeedConfig) -> DataFrame:
    """Return the benchmark seeds with their context, deduplicating passages shared by multiple items."""
    seeds = _extract_seeds(items, config).filter("seed IS NOT NULL")
    width_expr = f"least(size(words), {config.window}) AS width"
    seeds = seeds.selectExpr(
        "item_id", "seed", width_expr, *_seed_context_exprs(config)
    )
    passages = seeds.groupBy(
        "seed",
        "width",
        F.col("around").alias("item_around"),
        F.col("lead").alias("item_lead"),
    )
    return materialize(passages.agg(F.min("item_id").alias("item_id")))


def _find_seed_matches(
    docs: DataFrame, item_seeds: DataFrame, config: SeedConfig, seeds_per_pass: int
) -> DataFrame:
    """Semi-join document seeds with benchmark seeds, one hash bucket per pass to limit the broadcast size."""
    distinct_seeds = item_seeds.select("seed").distinct()
    n_passes = max(1, ceil(distinct_seeds.count() / seeds_per_pass))
    buckets = (
        F.broadcast(distinct_seeds.filter(f"pmod(seed, {n_passes}) = {i}"))
        for i in range(n_passes)
    )
    matches = (
        _extract_seeds(docs, config)
        .join(bucket, "seed", "left_semi")
        .selectExpr("doc", "seed", "at", *_seed_context_exprs(config))
        for bucket in buckets
    )
    return materialize(reduce(DataFrame.union, matches))


def _verify_matches(candidates: DataFrame, config: SeedConfig) -> DataFrame:
    """Return windows, starting `back` words before a seed match, that fit both texts and the substitution limit."""
    windows = candidates.selectExpr(
        "*", "explode(sequence(0, least(lead, item_lead))) AS back"
    ).filter(
        "lead - back + width <= size(around) AND item_lead - back + width <= size(item_around)"
    )
    mismatch_count_expr = " + ".join(
        f"int({i} < width AND get(around, lead - back + {i}) <> get(item_around, item_lead - back + {i}))"
        for i in range(config.window)
    )
    verified = windows.filter(
        f"{mismatch_count_expr} <= IF(width = {config.window}, {config.substitutions}, 0)"
    )
    return verified.selectExpr(
        "doc", "item_id", "at - back AS first", "at - back + width - 1 AS last"
    )


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a join key that distinguishes rows by id and text, even when ids are null or duplicated."""
    return F.struct(
        F.xxhash64(id_column).alias("id"),
        F.xxhash64(sanitize_text(text_column)).alias("text"),
    )


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items, as rows of `item_id` and `text`, that must not appear in training documents.

    Tokenized documents are never shuffled; they are scanned once per `seeds_per_pass` benchmark seeds.
    Null, empty and duplicate items have no effect, and an empty benchmark marks every document as clean.
    """

    items: DataFrame
    seeding: SeedConfig = SeedConfig()
    seeds_per_pass: int = 4 * MAX_BROADCAST_KEYS

    def _overlaps(self, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
        items = self.items.select(
            F.col("item_id").cast("long"), _word_hashes("text").alias("words")
        )
        item_seeds = _extract_benchmark_seeds(items, self.seeding)
        docs = docs.select(
            _row_key(id_column, text_column).alias("doc"),
            _word_hashes(text_column).alias("words"),
        )
        matches = _find_seed_matches(
            docs, item_seeds, self.seeding, self.seeds_per_pass
        )
        windows = _verify_matches(
            skew_join(matches, item_seeds, "seed", spread_by=["doc", "at"]),
            self.seeding,
        )
        covered = "flatten(transform(collect_set(struct(first, last)), window -> sequence(window.first, window.last)))"
        agg_expr = f"""struct(bigint(size(array_distinct({covered}))) AS overlap_words, bigint(min(first)) AS first_word,
                           array_sort(collect_set(item_id)) AS item_ids) AS found"""
        return materialize(windows.distinct().groupBy("doc").agg(F.expr(agg_expr)))

    def mark(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Add `is_contaminated`, the `overlap_words` count, the zero-based `first_word` of overlap, and `item_ids`.

        Texts are searched in full; null or empty texts are clean. When items share a passage, the smallest item id
        is reported. Document ids may be null or duplicated, since each row is checked using its own text.
        """
        key_col = temp_column_name()
        overlap_col = temp_column_name()
        overlaps = self._overlaps(docs, id_column, text_column).toDF(
            key_col, overlap_col
        )
        joined = docs.withColumn(key_col, _row_key(id_column, text_column)).join(
            overlaps, key_col, "left"
        )
        result_expr = f"""struct({overlap_col} IS NOT NULL AS is_contaminated,
                             coalesce({overlap_col}.overlap_words, 0) AS overlap_words,
                             {overlap_col}.first_word, coalesce({overlap_col}.item_ids, array()) AS item_ids)"""
        return with_struct_fields(joined, F.expr(result_expr)).drop(
            key_col, overlap_col
        )

    def remove_from(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Drop the rows that `mark` would flag as contaminated, leaving the rest unchanged."""
        key_col = temp_column_name()
        contaminated_keys = self._overlaps(docs, id_column, text_column).select(
            F.col("doc").alias(key_col)
        )
        keyed_docs = docs.withColumn(key_col, _row_key(id_column, text_column))
        return filter_by_keys(keyed_docs, contaminated_keys, "left_anti").drop(key_col)
