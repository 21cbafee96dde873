"""Queries that fit models to the stored expenses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.models import profiles
from tallyroll.models.forecast import forecast_months
from tallyroll.models.imputation import CategoryModel
from tallyroll.models.profiles import Profiles
from tallyroll.models.usual_prices import score_expenses
from tallyroll.scratch import create_scratch_folder
from tallyroll.sources.tables import read_input


def similar_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each member's five nearest neighbors by distribution of spending across categories."""
    return profiles.find_similar_members(
        Profiles.of(read_input(spark, data_dir, "expenses"))
    )


def spending_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members into eight clusters by spending profile."""
    output_path = f"{create_scratch_folder(spark, 'clusters')}/mean_profiles"
    return profiles.cluster_profiles(
        Profiles.of(read_input(spark, data_dir, "expenses")), output_path
    )


def expense_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each expense against the expected amount for its member and category."""
    return score_expenses(read_input(spark, data_dir, "expenses"))


def category_imputation(
    spark: SparkSession, data_dir: str, train_cutoff: str = "2024-07-01"
) -> DataFrame:
    """Impute missing categories, and predict all expenses from `train_cutoff` onward as a holdout set."""
    expenses = read_input(spark, data_dir, "expenses")
    is_training_row = (
        F.col("expense_date") < date.fromisoformat(train_cutoff)
    ) & F.isnotnull("category")
    return CategoryModel.fit(expenses.filter(is_training_row)).predict(
        expenses.filter(~is_training_row)
    )


def monthly_spend_forecast(
    spark: SparkSession, data_dir: str, start: str = "2022-01", end: str = "2024-09"
) -> DataFrame:
    """Return each member's forecast and actual spending for the three months after `end`."""
    return forecast_months(read_input(spark, data_dir, "expenses"), start, end)
