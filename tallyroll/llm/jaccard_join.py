"""Exact document similarity self-join using the Jaccard similarity of word n-grams.

Pairwise intersection sizes are the product of the document-shingle incidence matrix and its transpose. Documents
with overlapping prefixes are assigned to the same bucket (the `home` column), a contiguous range of matrix rows,
so nearly all large intersections fall in diagonal tiles. Only tiles that pass the prefix and size filters are
computed, and each tile is bounded in both dimensions.

    find exact duplicates -> deduplicate -> prefixes -> buckets, split into blocks -> tiles -> edges -> components
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.jaccard_tiles import (
    ANCHORED_STAR_SCHEMA,
    LINK_SCHEMA,
    STAR_SCHEMA,
    TileMatcher,
)
from tallyroll.llm.rows import broadcast_if_small, filter_by_keys, deduplicate_by_id
from tallyroll.llm.segments import to_binary_array
from tallyroll.llm.shingle_prefixes import find_shared_prefixes
from tallyroll.llm.shingles import build_shingle_sets
from tallyroll.llm.tasks import (
    make_chunked_udf,
    make_struct_array,
    sanitize_text,
    with_struct_fields,
)
from tallyroll.operators.components import connected_components
from tallyroll.operators.joins import skew_join, lookup_join
from tallyroll.scratch import materialize

# Among near-duplicates, the document with the most common shingles is the most likely to match all the others.
_REPRESENTATIVE_ID_EXPR = "min(struct(rarity, id)).id"
# Best-case size bounds for a group of documents, used by the size filter.
_SIZE_BOUND_EXPRS = (
    "min(size) AS least_size",
    "min(own) AS least_own",
    "max(size - own) AS most_shared",
)
_EXPLODE_BLOCKS_EXPR = "explode(sequence(0L, blocks - 1)) AS block"


@dataclass(frozen=True)
class _CandidateMatrix:
    """Candidate documents that may be similar to another document.

    `members` holds each document's sizes, bucket (`home`), `block` and bucket statistics. `rows` holds its
    `shingles`, and `visits` lists the other buckets it must probe for matches.
    """

    members: DataFrame
    rows: DataFrame
    visits: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    The full text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words
    yields a single shingle. A text that is null or has no words has no shingles and never matches.
    Shingles are compared by 64-bit hash. Ids must be integers. Rows with a null id are excluded, and rows sharing
    an id are deduplicated by keeping the greatest text. Other columns are ignored. Empty input gives empty output.

    Blocks are limited to approximately `block_rows` documents and `block_shingles` shingles.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    block_rows: int = 512
    block_shingles: int = 1 << 20

    def __post_init__(self):
        if (
            not isinstance(self.threshold, Fraction)
            or not 0 < self.threshold <= 1
            or self.shingle_words < 1
        ):
            raise ValueError(
                "threshold must be a Fraction above 0 and at most 1, and shingle_words positive"
            )

    def components(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the id, `n_shingles`, `component_id` and `copy_of` for each document.

        `component_id` is the minimum id in the connected component, and `copy_of` is the minimum id with an
        identical shingle set. Tiles whose documents are all known to be connected are skipped, so the cost of a
        near-duplicate cluster is linear in its size.
        """
        duplicate_map, matrix = self._prepare(docs, id_column, text_column)
        block_roots = self._diagonal(matrix)
        unanchored = matrix.members.filter("blocks > 1").join(
            block_roots.filter("NOT is_anchored"), "id", "left_semi"
        )
        probes = matrix.visits.union(self._promising(unanchored))
        cross_block_edges = self._multiply(
            matrix, probes, TileMatcher(self.threshold).connect, STAR_SCHEMA
        )
        roots = connected_components(
            block_roots.filter("id <> root")
            .select("id", "root")
            .union(cross_block_edges)
        )
        with_roots = lookup_join(
            duplicate_map,
            materialize(roots.toDF("copy_of", "root")),
            "copy_of",
            "left",
            spread_by=["id"],
        )
        component_id = F.coalesce("root", "copy_of").alias("component_id")
        return with_roots.select(
            F.col("id").alias(id_column), "n_shingles", component_id, "copy_of"
        )

    def pairs(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return all matching pairs of distinct shingle sets as `left_id` < `right_id`, `overlap` and `jaccard`.

        Each set is identified by its minimum document id. The output can be quadratic in the size of a
        near-duplicate cluster.
        """
        _, matrix = self._prepare(docs, id_column, text_column)
        probes = matrix.visits.union(self._promising(matrix.members))
        return self._multiply(
            matrix, probes, TileMatcher(self.threshold).links, LINK_SCHEMA
        ).distinct()

    def keep_one_per_group(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the row with the minimum id in each component, unchanged, plus all rows with a null id."""
        components = self.components(
            docs.select(
                F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
            )
        )
        duplicate_ids = materialize(
            components.filter("doc_id <> component_id").select(
                F.col("doc_id").alias(id_column)
            )
        )
        return filter_by_keys(
            deduplicate_by_id(docs, id_column, text_column), duplicate_ids, "left_anti"
        )

    def _prepare(
        self, docs: DataFrame, id_column: str, text_column: str
    ) -> tuple[DataFrame, _CandidateMatrix]:
        docs = docs.select(
            F.col(id_column).cast("long").alias("id"),
            sanitize_text(text_column).alias("text"),
        )
        docs = deduplicate_by_id(docs.filter("id IS NOT NULL"), "id", "text")
        duplicate_map = self._copies(docs)
        unique_docs = filter_by_keys(
            docs, duplicate_map.filter("id <> copy_of").select("id"), "left_anti"
        )
        total_shingles = (
            duplicate_map.filter("id = copy_of").agg(F.sum("n_shingles")).first()[0]
            or 0
        )
        prefixes = find_shared_prefixes(
            unique_docs, total_shingles, self.shingle_words, self.threshold
        )
        members = self._members(prefixes)
        shingle_rows = self._rows(
            filter_by_keys(docs, members.select("id"), "left_semi")
        )
        return duplicate_map, _CandidateMatrix(
            members, shingle_rows, self._visits(prefixes, members)
        )

    def _copies(self, docs: DataFrame) -> DataFrame:
        """Return each document's `n_shingles` and `copy_of`, the minimum id with an identical shingle set."""
        shingle_words = self.shingle_words

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            shingle_sets = build_shingle_sets(texts, shingle_words)
            digests = [
                hashlib.sha256(row.as_buffer()).digest()[:16]
                for row in to_binary_array(*shingle_sets)
            ]
            return make_struct_array(
                n_shingles=shingle_sets.sizes(), digest=pa.array(digests, pa.binary())
            )

        fingerprints = with_struct_fields(
            docs,
            make_chunked_udf(compute_fingerprints, "n_shingles long, digest binary")(
                "text"
            ),
        )
        fingerprints = materialize(fingerprints.drop("text"))
        by_digest = fingerprints.filter("n_shingles > 0").groupBy("digest")
        duplicate_digests = materialize(
            by_digest.agg(F.expr("min(id) AS first"), F.expr("count(*) AS n")).filter(
                "n > 1"
            )
        )
        duplicate_map = lookup_join(
            fingerprints, duplicate_digests, "digest", "left", spread_by=["id"]
        )
        return materialize(
            duplicate_map.selectExpr(
                "id", "n_shingles", "coalesce(first, id) AS copy_of"
            )
        )

    def _rows(self, docs: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words
        shingles_udf = make_chunked_udf(
            lambda texts: to_binary_array(
                *build_shingle_sets(texts, shingle_words)
            ).cast(pa.binary()),
            "binary",
        )
        return materialize(docs.select("id", shingles_udf("text").alias("shingles")))

    def _blocks(self) -> Column:
        return F.expr(
            f"ceil(greatest(count(*) / {self.block_rows}, sum(size) / {self.block_shingles}))"
        )

    def _members(self, prefixes: DataFrame) -> DataFrame:
        """Assign each document to a bucket (`home`) and a block within it.

        Each shingle is represented by its lowest-rarity document. A document goes to the bucket of the
        representative that covers the most shingles in its prefix.
        """
        representatives = materialize(
            prefixes.groupBy("shingle").agg(
                F.expr(f"{_REPRESENTATIVE_ID_EXPR} AS home")
            )
        )
        doc_columns = ("id", "size", "own", "rarity")
        votes = (
            lookup_join(prefixes, representatives, "shingle", spread_by=["id"])
            .groupBy(*doc_columns, "home")
            .count()
        )
        assignments = materialize(
            votes.groupBy(*doc_columns).agg(
                F.expr("max(struct(count, home)).home AS home")
            )
        )
        stat_exprs = (
            "count(*) AS population",
            f"{_REPRESENTATIVE_ID_EXPR} AS anchor",
            *_SIZE_BOUND_EXPRS,
        )
        bucket_stats = assignments.groupBy("home").agg(
            self._blocks().alias("blocks"), *map(F.expr, stat_exprs)
        )
        members = lookup_join(
            assignments, materialize(bucket_stats), "home", spread_by=["id"]
        )
        return materialize(
            members.withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
        )

    def _promising(self, probes: DataFrame) -> DataFrame:
        """Keep the probes that could reach the threshold given the size bounds from `_SIZE_BOUND_EXPRS`."""
        max_overlap = "least(size - own, most_shared)"
        min_union = f"size + greatest(least_own, least_size - {max_overlap})"
        size_filter = f"{self.threshold.denominator} * {max_overlap} >= {self.threshold.numerator} * ({min_union})"
        return probes.filter(size_filter).select("id", "size", "home")

    def _visits(self, prefixes: DataFrame, members: DataFrame) -> DataFrame:
        """Build cross-bucket probes: where prefixes overlap, the document in the smaller bucket probes the larger."""
        bucketed_prefixes = prefixes.join(
            members.select("id", "home", "population"), "id"
        )
        bucket_shingles = materialize(
            bucketed_prefixes.groupBy("shingle", "home", "population").agg(
                *map(F.expr, _SIZE_BOUND_EXPRS)
            )
        )
        shared_shingles = bucket_shingles.groupBy("shingle").agg(
            F.expr("min(struct(population, home)) AS smallest"), F.count("*")
        )
        shared_shingles = materialize(
            shared_shingles.toDF("shingle", "smallest", "homes")
            .filter("homes > 1")
            .drop("homes")
        )
        target_buckets = lookup_join(
            bucket_shingles, shared_shingles, "shingle", spread_by=["home"]
        ).filter("home <> smallest.home")
        probe_rows = bucketed_prefixes.selectExpr(
            "shingle", "id", "size", "own", "struct(population, home) AS origin"
        )
        candidates = skew_join(
            probe_rows,
            materialize(target_buckets.drop("smallest")),
            "shingle",
            spread_by=["id"],
        )
        return self._promising(
            candidates.filter("origin < struct(population, home)")
        ).distinct()

    def _diagonal(self, matrix: _CandidateMatrix) -> DataFrame:
        """Find connected components within each block, replicating the bucket's anchor to all of its blocks."""
        non_anchors = matrix.members.filter("id <> anchor").selectExpr(
            "id", "home", "block", "false AS is_anchor"
        )
        anchors = matrix.members.filter("id = anchor").selectExpr(
            "id", "home", _EXPLODE_BLOCKS_EXPR, "true"
        )
        blocks = (
            broadcast_if_small(non_anchors.union(anchors))
            .join(matrix.rows, "id")
            .groupBy("home", "block")
        )
        connect_within = TileMatcher(self.threshold).connect_within
        return materialize(
            blocks.applyInArrow(
                lambda block: connect_within(block), ANCHORED_STAR_SCHEMA
            )
        )

    def _multiply(
        self,
        matrix: _CandidateMatrix,
        probes: DataFrame,
        tile_func: Callable,
        schema: str,
    ) -> DataFrame:
        """Apply `tile_func` to each tile: a partition (`party`) of a bucket's probes and a block of its members."""
        probes = materialize(probes)
        partition_counts = probes.groupBy("home").agg(self._blocks().alias("parties"))
        tile_grid = materialize(
            partition_counts.join(
                matrix.members.filter("id = anchor").select("home", "blocks"), "home"
            )
        )
        probe_rows = lookup_join(
            probes, tile_grid, "home", spread_by=["id"]
        ).selectExpr(
            "id",
            "home",
            _EXPLODE_BLOCKS_EXPR,
            "pmod(xxhash64(id), parties) AS party",
            "true AS is_guest",
        )
        member_rows = lookup_join(
            matrix.members.drop("blocks"), tile_grid, "home", spread_by=["id"]
        ).selectExpr(
            "id",
            "home",
            "block",
            "explode(sequence(0L, parties - 1)) AS party",
            "false AS is_guest",
        )
        tiles = broadcast_if_small(materialize(probe_rows.union(member_rows))).join(
            matrix.rows, "id"
        )
        return tiles.groupBy("home", "block", "party").applyInArrow(
            lambda tile: tile_func(tile), schema
        )
