"""Similarity search and clustering on spending profiles: each category's share of a member's total."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.joins import lookup_join
from tallyroll.operators.neighbours import CELL_SIZE, find_nearest_neighbours
from tallyroll.reports.options import choices
from tallyroll.reports.scope import spending
from tallyroll.scratch import materialize, write_new
from tallyroll.session import run_concurrently

VALID_EXPENSE_FILTER = "amount > 0 AND category IS NOT NULL"


@dataclass(frozen=True)
class Profiles:
    """`vectors` holds each member's profile as sparse `indices` and `values`; `categories` maps `index` to category."""

    vectors: DataFrame
    categories: DataFrame

    @classmethod
    def of(cls, expenses: DataFrame) -> "Profiles":
        """Build profiles for all members with a positive, categorised expense. Refunds are excluded."""
        totals = materialize(
            spending(expenses.filter(VALID_EXPENSE_FILTER), "category").select(
                "member_id", "category", "total"
            )
        )
        categories = materialize(
            choices(totals, "category").selectExpr("category", "position - 1 AS index")
        )
        entries = (
            lookup_join(totals, categories, "category")
            .groupBy("member_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(index, double(total) AS total))) AS entries"
                ),
                F.expr("double(sum(total)) AS overall"),
            )
        )
        shares_expr = "transform(entries.total, total -> total / overall) AS values"
        return cls(
            entries.selectExpr("member_id", "entries.index AS indices", shares_expr),
            categories,
        )


def find_similar_members(
    profiles: Profiles,
    k: int = 5,
    tolerance: float = 0.0199,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each member's `k` nearest peers by the cosine similarity of their profiles.

    At each rank, the similarity is at most `tolerance` below that of an exhaustive search.
    """
    vectors = materialize(profiles.vectors.withColumnRenamed("member_id", "id"))
    peers = find_nearest_neighbours(vectors, k, tolerance, cell_size)
    return peers.selectExpr(
        "id AS member_id",
        "position",
        "peer AS peer_id",
        "least(similarity, 1D) AS similarity",
    )


def _with_features(profiles: Profiles) -> DataFrame:
    """Add a dense `features` vector for MLlib, with 0 for each category the member does not use."""
    shares_expr = "map_from_arrays(indices, values) AS shares"
    dense_expr = f"transform(sequence(0, {profiles.categories.count() - 1}), index -> coalesce(shares[index], 0D))"
    members = profiles.vectors.selectExpr("*", shares_expr).withColumn(
        "features", array_to_vector(F.expr(dense_expr))
    )
    return materialize(members.drop("shares"))


def _assign_best_clusters(
    members: DataFrame, num_clusters: int, num_restarts: int
) -> DataFrame:
    """Add `cluster_id` from the lowest-cost k-means run; a single run may converge to a poor local optimum."""
    if members.isEmpty():
        return members.withColumn("cluster_id", F.lit(0))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster_id"
        ).fit(members)

    models = run_concurrently(
        members.sparkSession, *(partial(fit, seed) for seed in range(num_restarts))
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(members)


def cluster_profiles(
    profiles: Profiles, output_path: str, num_clusters: int = 8, num_restarts: int = 4
) -> DataFrame:
    """Cluster members by spending profile and write the centroids to the new directory `output_path`.

    Returns each member's `cluster_id` and Euclidean `distance` from that cluster's centroid.
    """
    members = materialize(
        _assign_best_clusters(
            _with_features(profiles), num_clusters, num_restarts
        ).drop("features")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.expr("count(*) AS member_count")
    )
    shares = members.selectExpr(
        "cluster_id", "inline(arrays_zip(indices, values)) AS (index, share)"
    )
    mean_shares = (
        shares.groupBy("cluster_id", "index")
        .agg(F.expr("sum(share) AS share"))
        .join(cluster_sizes, "cluster_id")
        .join(profiles.categories, "index")
        .selectExpr(
            "cluster_id",
            "member_count",
            "index",
            "category",
            "share / member_count AS mean_share",
        )
    )
    centroids = write_new(mean_shares, output_path).groupBy("cluster_id")
    centroids = centroids.agg(
        F.expr(
            "map_from_entries(sort_array(collect_list(struct(index, mean_share)))) AS centre"
        )
    )
    diff_expr = "map_zip_with(map_from_arrays(indices, values), centre, (i, own, mean) -> nvl(own, 0) - nvl(mean, 0))"
    distance_expr = f"sqrt(aggregate(map_values({diff_expr}), 0D, (so_far, gap) -> so_far + gap * gap)) AS distance"
    with_centroids = lookup_join(
        members, centroids, "cluster_id", spread_by=["member_id"]
    )
    return with_centroids.selectExpr("member_id", "cluster_id", distance_expr)
