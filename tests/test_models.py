"""Test that the models outperform naive baselines on held-out orders without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice, permutations

import numpy as np
import pytest

from tests.builders import make_fact_df, order, write_dataset
from tests.comparison import rows_of, run_sql, sorted_column_values
from tillhouse.models import customers, queries, recommendations
from tillhouse.models.demand import daily_revenue_forecast
from tillhouse.models.recommendations import product_recommendations
from tillhouse.runtime import workspace


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, data_root) -> str:
    return str(data_root / request.param)


@pytest.fixture
def large_sample(data_root) -> str:
    """Return the large dataset's path. Revenue varies too much to evaluate forecasts on a small sample."""
    return str(data_root / "sf0.1")


def area_under_curve(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def distances_to_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_cluster_inertia_is_close_to_best_kmeans_restart(spark, sample):
    result = queries.customer_clusters(spark, sample).toArrow().to_pandas()
    log_rfm = np.log1p(
        result[["recency_days", "frequency", "monetary_value"]].to_numpy(float).clip(0)
    )
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = result.cluster_id.to_numpy()

    def compute_kmeans_inertia(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(40):
            distances = distances_to_means(points, distances.argmin(axis=1))
        return distances.min(axis=1).sum()

    distances = distances_to_means(points, labels)
    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert distances[np.arange(len(points)), labels].sum() <= 1.1 * min(
        map(compute_kmeans_inertia, range(10))
    )


def test_repeat_purchase_model_is_calibrated_and_auc_is_within_tolerance_of_recency_baseline(
    spark, sample
):
    result = queries.repeat_purchase_model(spark, sample).toArrow().to_pandas()
    labels = result.bought_again
    assert (
        area_under_curve(result.probability, labels)
        >= area_under_curve(-result.recency_days, labels) - 0.03
    )
    assert ((result.probability - labels) ** 2).mean() < labels.var(ddof=0)


XFAIL_BELOW_BASELINE = pytest.mark.xfail(
    strict=True, reason="on these 1,109 customers the area is a little below recency's"
)


@pytest.mark.parametrize(
    "sample",
    [pytest.param("sf0.01", marks=XFAIL_BELOW_BASELINE), "sf0.1"],
    indirect=True,
)
def test_repeat_purchase_auc_beats_recency_baseline(spark, sample):
    result = queries.repeat_purchase_model(spark, sample).toArrow().to_pandas()
    labels = result.bought_again
    assert area_under_curve(result.probability, labels) >= area_under_curve(
        -result.recency_days, labels
    )


def test_customer_value_forecast_beats_last_quarter_baseline(spark, large_sample):
    result = (
        queries.customer_value_forecast(spark, large_sample)
        .drop("customer_id")
        .toArrow()
        .to_pandas()
    )
    previous, actual, predicted = result.to_numpy(float).T
    assert abs(predicted - actual).mean() < abs(previous - actual).mean()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)


def test_daily_revenue_forecast_beats_last_week_baseline(spark, large_sample):
    result = (
        queries.daily_revenue_forecast(spark, large_sample)
        .drop("region", "forecast_date")
        .toArrow()
        .to_pandas()
    )
    actual, last_week, predicted = result.to_numpy(float).T
    assert abs(predicted - actual).sum() < abs(last_week - actual).sum()


def test_category_imputation_beats_majority_class_on_held_out_products(spark, sample):
    accuracy_sql = """
        SELECT avg((category = predicted_category)::INT), avg((category = (SELECT mode(category) FROM sales_fact))::INT)
        FROM sales_fact JOIN predictions USING (product_id, product_name) WHERE held_out
    """
    predictions = queries.category_imputation(spark, sample).toArrow()
    [(model_accuracy, baseline_accuracy)] = rows_of(
        run_sql(accuracy_sql, sample, predictions=predictions)
    )
    assert model_accuracy >= baseline_accuracy + 0.25


def get_products_by_customer(data_dir: str, comparison: str) -> dict[str, set[str]]:
    statement = f"SELECT customer_id, list(product_id) FROM sales_fact WHERE order_date {comparison} '{queries.CUTOFF}'"
    return {
        customer: set(products)
        for customer, products in rows_of(run_sql(f"{statement} GROUP BY 1", data_dir))
    }


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_sample):
    histories = get_products_by_customer(large_sample, "<")
    holdout = get_products_by_customer(large_sample, ">=")
    buyer_counts = Counter(
        product for products in histories.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        not holdout.get(customer, set()).isdisjoint(
            islice((item for item in best_sellers if item not in products), 10)
        )
        for customer, products in histories.items()
    )
    recommended = rows_of(
        queries.product_recommendations(spark, large_sample).select(
            "customer_id", "product_id"
        )
    )
    assert (
        len(
            {
                customer
                for customer, product in recommended
                if product in holdout.get(customer, ())
            }
        )
        > baseline_hits
    )


def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, awkward_data):
    histories = get_products_by_customer(awkward_data, "<")
    recommended = defaultdict(list)
    for customer, *entry in rows_of(
        queries.product_recommendations(spark, awkward_data)
    ):
        recommended[customer].append(entry)
    assert set(recommended) <= set(histories)
    all_products = set().union(*histories.values())
    for customer, products in histories.items():
        ranks, product_ids, scores = (
            map(list, zip(*recommended[customer]))
            if recommended[customer]
            else ([], [], [])
        )
        assert ranks == list(range(1, min(10, len(all_products - products)) + 1))
        assert len(set(product_ids) & (all_products - products)) == len(ranks)
        assert scores == sorted(scores, reverse=True)


def test_co_purchased_product_outranks_best_seller(spark):
    baskets = [("tent", "stove")] * 3 + [("milk",)] * 6 + [("tent",)]
    rows = [
        order("O", customer_id=f"C{n}", product_id=item)
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    result_df = product_recommendations(make_fact_df(spark, *rows)).where(
        "customer_id = 'C9'"
    )
    assert rows_of(result_df.select("recommendation_rank", "product_id")) == [
        (1, "stove"),
        (2, "milk"),
    ]


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (queries.repeat_purchase_model, "bought_again"),
        (queries.customer_value_forecast, "actual_revenue"),
        (queries.daily_revenue_forecast, "actual_revenue"),
    ],
)
def test_held_out_orders_do_not_leak_into_predictions(
    spark, awkward_data, tmp_path, query, outcome
):
    history = run_sql(
        f"SELECT * FROM sales_fact WHERE order_date < '{queries.CUTOFF}'", awkward_data
    )
    expected = rows_of(
        query(spark, write_dataset(tmp_path, sales_fact=history.to_pylist())).drop(
            outcome
        )
    )
    assert all(0 <= row[-1] < np.inf for row in expected)
    assert rows_of(query(spark, awkward_data).drop(outcome)) == [
        (*row[:-1], pytest.approx(row[-1])) for row in expected
    ]


def test_held_out_categories_do_not_leak_into_predictions(
    spark, awkward_data, tmp_path
):
    relabel_sql = "SELECT * REPLACE (if(product_id[-1] IN ('0', '5'), 'leaked', category) AS category) FROM sales_fact"
    relabelled_dir = write_dataset(
        tmp_path, sales_fact=run_sql(relabel_sql, awkward_data).to_pylist()
    )
    before, after = (
        rows_of(
            queries.category_imputation(spark, data_dir).select(
                "product_name", "predicted_category"
            )
        )
        for data_dir in (awkward_data, relabelled_dir)
    )
    assert before == after
    assert len(set(before)) == len(dict(before))


def test_customer_models_handle_single_order(spark):
    fact_df = make_fact_df(spark, order("A", date(2024, 9, 1), revenue=-5))
    assert sorted_column_values(customers.customer_clusters(fact_df), "cluster_id") == [
        0
    ]
    assert sorted_column_values(
        customers.repeat_purchase_model(fact_df, queries.CUTOFF), "probability"
    ) == [0.5]
    assert sorted_column_values(
        customers.customer_value_forecast(fact_df, queries.CUTOFF), "predicted_revenue"
    ) == [0.0]


def days_ago(days: int) -> date:
    return queries.CUTOFF - timedelta(days)


def test_forecast_is_close_to_daily_mean_for_new_and_sparse_regions(spark):
    new_rows = [
        order("Y", days_ago(age), region="young", revenue=1000) for age in range(1, 41)
    ]
    sparse_rows = [
        order("S", days_ago(age), region="sparse", revenue=900)
        for age in range(2, 400, 3)
    ]
    forecast_df = daily_revenue_forecast(
        make_fact_df(spark, *new_rows, *sparse_rows), queries.CUTOFF
    )
    mean_by_region = dict(
        rows_of(forecast_df.groupBy("region").avg("predicted_revenue"))
    )
    assert mean_by_region == pytest.approx({"young": 1000, "sparse": 300}, rel=0.03)


def test_daily_revenue_forecast_uses_multi_year_history(spark):
    def forecast_total_revenue(old_revenue: int) -> float:
        fact_df = make_fact_df(
            spark,
            order("A", days_ago(1)),
            order("B", days_ago(900), revenue=old_revenue),
        )
        return sum(
            sorted_column_values(
                daily_revenue_forecast(fact_df, queries.CUTOFF), "predicted_revenue"
            )
        )

    assert forecast_total_revenue(5000) > forecast_total_revenue(50)


def test_customer_value_forecast_increases_with_spend_at_equal_frequency(spark):
    order_values = {"small": 10, "big": 10_000, "usual": 100}
    rows = [
        order("O", days_ago(age), customer_id=customer, revenue=revenue)
        for customer, revenue in order_values.items()
        for age in range(5, 400, 40 if customer == "usual" else 13)
    ]
    forecast_df = customers.customer_value_forecast(
        make_fact_df(spark, *rows), queries.CUTOFF
    )
    predicted = dict(rows_of(forecast_df.select("customer_id", "predicted_revenue")))
    assert predicted["big"] > 3 * predicted["small"] > 0


def brute_force_recommendations(histories: dict[str, set[str]]) -> list[tuple]:
    pair_counts = Counter(
        pair for purchased in histories.values() for pair in permutations(purchased, 2)
    )
    buyer_counts = Counter(
        item for purchased in histories.values() for item in purchased
    )
    affinities = {
        pair: (count - 0.75) / buyer_counts[pair[0]]
        for pair, count in pair_counts.items()
    }
    expected = []
    for customer, purchased in sorted(histories.items()):
        scores = {
            candidate: count / buyer_counts.total()
            + max(affinities.get((item, candidate), 0) for item in purchased)
            for candidate, count in buyer_counts.items()
            if candidate not in purchased
        }
        top_items = sorted(scores, key=lambda item: (-scores[item], item))[:10]
        expected += [
            (customer, rank, item, scores[item])
            for rank, item in enumerate(top_items, start=1)
        ]
    return expected


def test_recommendations_match_brute_force(spark, awkward_data):
    expected = brute_force_recommendations(get_products_by_customer(awkward_data, "<"))
    assert rows_of(queries.product_recommendations(spark, awkward_data)) == expected


@pytest.mark.parametrize("days_apart", [0, 30])
def test_co_purchases_count_regardless_of_intervening_purchases(spark, days_apart):
    baskets = (
        [("axe", *(f"part {n}.{k}" for k in range(5)), "tent") for n in range(3)]
        + [("milk",)] * 6
        + [("axe",)]
    )
    rows = [
        order(
            "O",
            days_ago(400 - position * days_apart),
            customer_id=f"C{n}",
            product_id=item,
        )
        for n, basket in enumerate(baskets)
        for position, item in enumerate(basket)
    ]
    result_df = product_recommendations(make_fact_df(spark, *rows), n=1).where(
        "customer_id = 'C9'"
    )
    assert sorted_column_values(result_df, "product_id") == ["tent"]


def test_recommendations_match_brute_force_for_large_purchase_histories(
    spark, as_at_scale, monkeypatch
):
    monkeypatch.setattr(recommendations, "_RANKS_PER_RUN", 8)
    rng = random.Random(1)
    product_ids = [f"P{number}" for number in range(120)]
    histories = {
        f"C{n}": set(rng.sample(product_ids, size))
        for n, size in enumerate([80, 80, 30, *[1, 2, 3] * 20])
    }
    rows = [
        order("O", customer_id=customer, product_id=item)
        for customer, items in histories.items()
        for item in items
    ]
    assert rows_of(
        product_recommendations(make_fact_df(spark, *rows))
    ) == brute_force_recommendations(histories)


def test_recommendations_do_not_materialize_all_product_pairs(spark, monkeypatch):
    written_dfs, write = [], workspace.write_parquet
    monkeypatch.setattr(
        workspace,
        "write_parquet",
        lambda *args: written_dfs.append(write(*args)) or written_dfs[-1],
    )
    rng = random.Random(2)
    product_ids = [f"P{number}" for number in range(200)]
    histories = {f"C{number}": set(rng.sample(product_ids, 30)) for number in range(20)}
    rows = [
        order("O", customer_id=customer, product_id=item)
        for customer, items in histories.items()
        for item in items
    ]
    assert rows_of(
        product_recommendations(make_fact_df(spark, *rows))
    ) == brute_force_recommendations(histories)
    assert max(df.count() for df in written_dfs) <= len(rows)


def test_recommendations_match_brute_force_when_skewed_products_span_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "_PAIRS_PER_BLOCK", 60)
    monkeypatch.setattr(recommendations, "_RANKS_PER_RUN", 8)
    rng = random.Random(3)
    product_ids = [f"P{number}" for number in range(120)]
    histories = {
        f"C{n}": set(rng.sample(product_ids, size))
        for n, size in enumerate([80, 70, 30, *[1, 2, 3] * 20])
    }
    histories |= {
        f"D{number}": {"milk", *rng.sample(product_ids, 2)} for number in range(30)
    }
    rows = [
        order("O", customer_id=customer, product_id=item)
        for customer, items in histories.items()
        for item in items
    ]
    assert rows_of(
        product_recommendations(make_fact_df(spark, *rows))
    ) == brute_force_recommendations(histories)
