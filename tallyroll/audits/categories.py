"""Detect spelling variants of a category that reports treat as separate categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.money import sum_or_zero
from tallyroll.operators.sizing import materialize_for_stats

# Compare letters and digits only, ignoring case, accents, width and Unicode normalization form.
_NORMALIZED_CATEGORY = (
    r"collate(regexp_replace(category, r'[^\p{L}\p{N}]', ''), 'UNICODE_CI_AI')"
)


def find_category_variants(expenses: DataFrame) -> DataFrame:
    """Return each category variant with its most common spelling (`usual_spelling`), row count and total.

    Reports match categories exactly, so spending under a variant is missing from the canonical category's total.
    """
    by_category = expenses.filter("category IS NOT NULL").groupBy("category")
    spellings = materialize_for_stats(
        by_category.agg(F.count("*").alias("row_count"), sum_or_zero().alias("total"))
    )
    spellings = spellings.withColumn("spelling", F.expr(_NORMALIZED_CATEGORY)).filter(
        "spelling <> ''"
    )
    canonical = spellings.groupBy("spelling").agg(
        F.expr("min(struct(-row_count, category)).category AS usual_spelling")
    )
    variants = spellings.join(canonical, "spelling").filter(
        "category <> usual_spelling"
    )
    return variants.select("category", "usual_spelling", "row_count", "total")
