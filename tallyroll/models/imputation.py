"""Impute an expense's category from its member and amount using naive Bayes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.joins import lookup_join
from tallyroll.operators.sizing import materialize_for_stats
from tallyroll.operators.survivors import last_per_key
from tallyroll.scratch import materialize

# Log-scale amount buckets, each spanning a factor of 1.4. Refunds, zero and null get separate buckets.
_AMOUNT_BUCKET_EXPR = "coalesce(int(sign(amount) * ceil(3 * log1p(100 * abs(double(amount))))), 1000) AS band"
# Pseudocounts that smooth the per-member and per-bucket category distributions towards the global prior.
_MEMBER_SMOOTHING, _BAND_SMOOTHING = 20, 5


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes classifier backed by category counts per member and amount bucket."""

    counts: DataFrame

    @classmethod
    def fit(cls, expenses: DataFrame) -> "CategoryModel":
        labelled = expenses.filter("category IS NOT NULL").selectExpr(
            "member_id", _AMOUNT_BUCKET_EXPR, "category"
        )
        return cls(
            materialize(
                labelled.groupBy("member_id", "band", "category").agg(
                    F.expr("count(*) AS n")
                )
            )
        )

    def _counts_by(self, *keys: str, name: str) -> DataFrame:
        return materialize_for_stats(
            self.counts.groupBy(*keys, "category").agg(F.sum("n").alias(name))
        )

    def _best_categories(self, features: DataFrame) -> DataFrame:
        """Return the most likely category for each member and amount bucket.

        A category the member has never used can score highest only as the bucket's top category or, failing
        that, the most frequent one overall. Considering only these and the member's own avoids a cross join.
        """
        priors = self._counts_by(name="n").withColumn(
            "everything", self.counts.agg(F.sum("n")).scalar()
        )
        priors = materialize(priors.selectExpr("category", "n / everything AS prior"))
        bucket_counts = self._counts_by("band", name="in_band")
        bucket_weight = f"(coalesce(in_band, 0) + {_BAND_SMOOTHING} * prior)"

        member_counts = lookup_join(
            self._counts_by("member_id", name="by_member"), priors, "category"
        )
        member_scores = lookup_join(
            features.join(member_counts, "member_id"),
            bucket_counts,
            ["band", "category"],
            "left",
        )
        member_scores = member_scores.withColumn(
            "score",
            F.expr(f"(by_member / prior + {_MEMBER_SMOOTHING}) * {bucket_weight}"),
        )

        bucket_scores = lookup_join(bucket_counts, priors, "category").withColumn(
            "score", F.expr(f"{_MEMBER_SMOOTHING} * {bucket_weight}")
        )
        best_per_bucket = last_per_key(
            bucket_scores.select("band", "score", "category"), ["band"], ["score"]
        )
        most_frequent = priors.agg(
            F.expr("max(struct(prior, category)).category")
        ).scalar()
        fallback = lookup_join(
            features, materialize_for_stats(best_per_bucket), "band", "left"
        )
        fallback = fallback.withColumn(
            "category", F.coalesce("category", most_frequent)
        )

        columns = ("member_id", "band", "score", "category")
        return last_per_key(
            member_scores.select(*columns).union(fallback.select(*columns)),
            ["member_id", "band"],
            ["score"],
        )

    def predict(self, expenses: DataFrame) -> DataFrame:
        """Return each expense's `doc_code`, original `category` (not used as a feature) and `predicted_category`."""
        bucketed = expenses.selectExpr(
            "doc_code", "category", "member_id", _AMOUNT_BUCKET_EXPR
        )
        feature_cols = ["member_id", "band"]
        best_categories = self._best_categories(
            materialize_for_stats(bucketed.select(*feature_cols).distinct())
        )
        predictions = materialize(
            best_categories.selectExpr(*feature_cols, "category AS predicted_category")
        )
        with_predictions = lookup_join(
            bucketed, predictions, feature_cols, spread_by=["doc_code"]
        )
        return with_predictions.select("doc_code", "category", "predicted_category")
