"""Tests validating sketches against exact results, and models against brute-force results or held-out rows."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyroll.models.forecast import forecast_months
from tallyroll.models.imputation import CategoryModel
from tallyroll.models.profiles import Profiles, cluster_profiles, find_similar_members
from tallyroll.models.usual_prices import score_expenses
from tallyroll.queries import models, reports, requests
from tallyroll.reports import sketches
from tallyroll.reports.scope import Scope
from tallyroll.schemas import EXPENSES, MEMBERS
from tallyroll.scratch import materialize
from tallyroll.sources.tables import read_input
from tests.comparison import connect, get_sample_folder
from tests.support import collect_sorted_rows, table


@pytest.fixture(scope="module")
def sample() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_folder, sample) -> str:
    return odd_folder if request.param == "odd" else sample


def test_member_counts_are_within_tolerance_and_expense_counts_are_exact(spark, folder):
    exact_counts = connect(folder).sql(
        """SELECT request_id, count(month), count(DISTINCT name) FROM report_requests
           LEFT JOIN (SELECT name, strftime(expense_date, '%Y-%m') AS month
                      FROM expenses JOIN members USING (member_id))
             ON month >= coalesce(start_month, month) AND month <= coalesce(end_month, month)
           GROUP BY request_id ORDER BY request_id"""
    )
    for actual, expected in zip(
        collect_sorted_rows(requests.approx_period_members(spark, folder)),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert abs(actual[2] - expected[2]) <= 0.03 * expected[2]


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark):
    num_rows = 300_000
    uniform_df = spark.range(num_rows).selectExpr(
        "'FUEL' AS category", f"CAST(id * 7919 % {num_rows} AS DECIMAL(18,2)) AS amount"
    )
    edge_case_df = spark.sql(
        "VALUES ('', 9999999999999999.99), ('', NULL), (NULL, 1.00), ('EMPTY', NULL)"
    )
    other_columns = (
        "string(amount) AS doc_code",
        "1L AS member_id",
        "current_date() AS expense_date",
    )
    expenses = uniform_df.union(edge_case_df).selectExpr("*", *other_columns)
    members = materialize(table(spark, MEMBERS, [(1, None, None, None)]))
    quantiles = collect_sorted_rows(
        sketches.estimate_amount_quantiles(Scope(expenses, members))
    )
    single_value_quantiles = {
        (category, count, str(amount)) for category, _, count, amount in quantiles[:5]
    }
    assert single_value_quantiles == {("", 1, "9999999999999999.99")}
    assert [(category, count) for category, _, count, _ in quantiles[5:]] == [
        ("FUEL", num_rows)
    ] * 5
    assert all(
        abs(amount - num_rows * percentile // 100) <= 0.001 * num_rows
        for _, percentile, _, amount in quantiles[5:]
    )


def test_quantile_rank_error_is_bounded_for_every_category(spark, folder):
    amounts_sql = "SELECT category, list(amount) FROM expenses SEMI JOIN members USING (member_id)"
    amounts = dict(
        connect(folder)
        .sql(f"{amounts_sql} WHERE category || amount NOTNULL GROUP BY ALL")
        .fetchall()
    )
    quantiles = collect_sorted_rows(reports.approx_amount_quantiles(spark, folder))
    assert len(quantiles) == 5 * len(amounts)
    for category, percentile, count, amount in quantiles:
        values = np.array(amounts[category])
        assert count == len(values) and amount in values
        assert (
            (values < amount).mean() - 0.002
            <= percentile / 100
            <= (values <= amount).mean() + 0.002
        )


def test_frequent_amounts_are_within_error_bounds(spark, folder):
    pairs_sql = "SELECT category, amount FROM expenses WHERE category || amount NOTNULL"
    exact_counts = Counter(connect(folder).sql(pairs_sql).fetchall())
    frequent_df = reports.approx_frequent_amounts(spark, folder)
    approx_counts = {row[:2]: row[2] for row in collect_sorted_rows(frequent_df)}
    num_rows = exact_counts.total()
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.001 * num_rows
    } <= set(approx_counts)
    assert all(exact_counts[pair] >= 0.0007 * num_rows for pair in approx_counts)
    assert all(
        0 <= count - exact_counts[pair] <= 0.0003 * num_rows
        for pair, count in approx_counts.items()
    )


def test_frequent_amounts_handles_many_partitions_and_empty_input(spark):
    amount = "CAST(IF(id % 1000 = 0, -0.5, IF(id % 2000 = 1, 7, id)) AS DECIMAL(18,2)) AS amount"
    expenses = spark.range(600_000, numPartitions=300).selectExpr(
        "' two\\nwords ' AS category", amount
    )
    ((category, amount, count),) = collect_sorted_rows(
        sketches.find_frequent_amounts(expenses)
    )
    assert (category, amount) == (" two\nwords ", -0.5) and 600 <= count <= 780
    assert (
        collect_sorted_rows(
            sketches.find_frequent_amounts(materialize(expenses.limit(0)))
        )
        == []
    )


def compute_spending_profiles(folder: str) -> pd.DataFrame:
    totals_sql = "SELECT member_id, category, sum(amount)::DOUBLE AS total FROM expenses WHERE amount > 0 GROUP BY ALL"
    category_totals = connect(folder).sql(totals_sql).df().dropna()
    spend_matrix = category_totals.pivot(
        index="member_id", columns="category", values="total"
    ).fillna(0)
    return spend_matrix.div(spend_matrix.sum(axis=1), axis=0)


@pytest.mark.parametrize("small_cells", [False, True])
def test_similar_members_approximate_brute_force_search(spark, small_cells):
    folder = get_sample_folder("sf0.1")
    profiles = compute_spending_profiles(folder)
    if small_cells:
        neighbours = find_similar_members(
            Profiles.of(read_input(spark, folder, "expenses")), cell_size=128
        ).toPandas()
    else:
        neighbours = models.similar_members(spark, folder).toPandas()
    unit_vectors = profiles.to_numpy() / np.linalg.norm(profiles, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    member_idx = profiles.index.get_indexer(neighbours.member_id)
    peer_idx = profiles.index.get_indexer(neighbours.peer_id)
    assert len(set(zip(member_idx, peer_idx))) == len(neighbours) == 5 * len(profiles)
    np.testing.assert_allclose(
        neighbours.similarity, similarities[member_idx, peer_idx], atol=1e-12
    )
    assert (
        neighbours.similarity
        >= -np.sort(-similarities, axis=1)[member_idx, neighbours.position - 1] - 0.02
    ).all()


def reference_k_means_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).permutation(points)[:8]
    for _iteration in range(50):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = (
            pd.DataFrame(points)
            .groupby(squared_distances.argmin(axis=1))
            .mean()
            .to_numpy()
        )
    return squared_distances.min(axis=1).sum()


def test_clustering_has_low_cost_and_writes_centroids(spark, folder, tmp_path):
    profiles = compute_spending_profiles(folder)
    output_path = str(tmp_path / "means")
    assignments = cluster_profiles(
        Profiles.of(read_input(spark, folder, "expenses")), output_path
    ).toPandas()
    assignments = assignments.set_index("member_id", verify_integrity=True).loc[
        profiles.index
    ]
    centroids = profiles.groupby(assignments.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert set(assignments.cluster_id) <= set(range(8))
    expected_distances = np.linalg.norm(
        profiles - centroids.loc[assignments.cluster_id].values, axis=1
    )
    np.testing.assert_allclose(assignments.distance, expected_distances, atol=1e-12)
    assert (assignments.distance <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 1.3 * min(
        reference_k_means_cost(profiles.to_numpy(), seed) for seed in range(20)
    )
    saved_centroids = (
        pd.read_parquet(output_path)
        .pivot(index="cluster_id", columns="category", values="mean_share")
        .fillna(0)
    )
    np.testing.assert_allclose(
        saved_centroids[centroids.columns], centroids, atol=1e-12
    )


def test_cluster_query_assigns_every_profile_with_low_cost(spark, sample):
    profiles = compute_spending_profiles(sample)
    assignments = models.spending_profile_clusters(spark, sample).toPandas()
    assert (
        sorted(assignments.member_id) == sorted(profiles.index)
        and assignments.cluster_id.nunique() == 8
    )
    assert (assignments.distance**2).sum() <= 1.3 * min(
        reference_k_means_cost(profiles.to_numpy(), seed) for seed in range(20)
    )


def assert_is_least_squares_fit(scored: pd.DataFrame) -> None:
    design_matrix = pd.get_dummies(
        scored[["member_id", "category"]].astype(str)
    ).to_numpy(float)
    amounts = scored.amount.to_numpy(float)
    fitted = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, np.log(amounts), rcond=None)[0]
    )
    np.testing.assert_allclose(scored.expected_amount, fitted, rtol=1e-9)
    np.testing.assert_allclose(scored.score, amounts / fitted, rtol=1e-9)


def test_expected_amounts_match_least_squares_fit(spark, odd_folder):
    for folder in (odd_folder, get_sample_folder("sf0.001")):
        scored = models.expense_anomaly_scores(spark, folder).toPandas()
        count_result = connect(folder).execute(
            "SELECT count(category) FROM expenses WHERE amount > 0"
        )
        assert (len(scored),) == count_result.fetchone()
        assert_is_least_squares_fit(scored)


def test_fit_handles_disjoint_categories_and_raises_on_non_convergence(spark):
    records = [
        (1, 10, "a"),
        (1, 40, "a"),
        (1, 7, "b"),
        (2, 90, "a"),
        (2, 3, "b"),
        (2, 55, "c"),
    ]
    records += [(3, 8, "alone"), (3, 2, "alone")]
    rows = [
        (str(doc_code), member_id, "2024-01-01", *values)
        for doc_code, (member_id, *values) in enumerate(records)
    ]
    expenses = materialize(table(spark, EXPENSES, rows))
    assert_is_least_squares_fit(score_expenses(expenses).toPandas())
    assert score_expenses(expenses.where("amount < 0")).isEmpty()
    with pytest.raises(ArithmeticError, match="did not converge"):
        score_expenses(expenses, most_steps=1)


def test_category_imputation_beats_majority_class_baseline_on_holdout(spark, sample):
    predictions = models.category_imputation(spark, sample).toPandas()
    count_sql = "SELECT count(*) FROM expenses WHERE category IS NULL OR expense_date >= '2024-07-01'"
    assert (
        (predictions.doc_code.nunique(),)
        == (len(predictions),)
        == connect(sample).execute(count_sql).fetchone()
    )
    assert predictions.predicted_category.notna().all()
    labelled = predictions.dropna()
    baseline_accuracy = labelled.category.value_counts(normalize=True).max()
    assert (
        labelled.category == labelled.predicted_category
    ).mean() >= baseline_accuracy + 0.15


def test_prediction_ignores_existing_category_and_handles_unseen_members_and_amounts(
    spark,
):
    def make_expenses(*records):
        rows = [
            (str(doc_code), member_id, "2024-01-01", *values)
            for doc_code, (member_id, *values) in enumerate(records)
        ]
        return materialize(table(spark, EXPENSES, rows))

    model = CategoryModel.fit(
        make_expenses(
            *[(1, 5, "TOLL")] * 3, (1, 900, "RENT"), (1, 900, "RENT"), (1, 900, None)
        )
    )
    test_df = make_expenses(
        (1, 900, "TOLL"), (7, 900, None), (7, None, "RENT"), (1, -3, "NEW")
    )
    predictions = collect_sorted_rows(
        model.predict(test_df), "doc_code", "predicted_category"
    )
    assert predictions == [("0", "RENT"), ("1", "RENT"), ("2", "TOLL"), ("3", "TOLL")]
    assert (
        collect_sorted_rows(
            CategoryModel.fit(make_expenses()).predict(test_df), "predicted_category"
        )
        == [(None,)] * 4
    )


def test_forecast_beats_naive_last_month_baseline(spark, sample):
    forecast = models.monthly_spend_forecast(spark, sample).toPandas()
    last_month_sql = "SELECT member_id, sum(amount)::DOUBLE FROM expenses WHERE strftime(expense_date, '%Y-%m') = '2024-09'"
    baseline = forecast.member_id.map(
        dict(connect(sample).sql(f"{last_month_sql} GROUP BY ALL").fetchall())
    ).fillna(0)
    actual = forecast.actual.astype(float)
    assert (forecast.forecast - actual).abs().mean() <= 0.95 * (
        baseline - actual
    ).abs().mean()


def test_forecast_is_finite_and_ignores_data_outside_training_window(spark, odd_folder):
    expenses = read_input(spark, odd_folder, "expenses")
    forecast = forecast_months(expenses, "2022-01", "2024-09")
    train_df = expenses.where(F.col("expense_date").between("2022-01-01", "2024-09-30"))
    train_only_forecast = forecast_months(train_df, "2022-01", "2024-09")
    full_rows, train_only_rows = (
        collect_sorted_rows(df, "member_id", "month", "forecast")
        for df in (forecast, train_only_forecast)
    )
    assert [row[:2] for row in full_rows] == [row[:2] for row in train_only_rows]
    assert np.isfinite([row[2] for row in full_rows]).all()
    np.testing.assert_allclose(
        [row[2] for row in full_rows], [row[2] for row in train_only_rows]
    )

    actuals_sql = """SELECT member_id, month, coalesce(sum(amount) FILTER (strftime(expense_date, '%Y-%m') = month), 0)
                FROM (SELECT *, unnest(['2024-10', '2024-11', '2024-12']) AS month FROM expenses) GROUP BY ALL
                HAVING bool_or(expense_date BETWEEN '2022-01-01' AND '2024-09-30') ORDER BY ALL"""
    assert (
        collect_sorted_rows(forecast, "member_id", "month", "actual")
        == connect(odd_folder).sql(actuals_sql).fetchall()
    )
