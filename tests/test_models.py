"""Test model accuracy on holdout data, absence of data leakage, and edge-case handling."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermill import Shop
from ordermill.models import queries, sql
from ordermill.models.churn import predict_churn
from ordermill.models.forecast import forecast_revenue
from ordermill.models.recommendations import PRIOR_PURCHASES
from ordermill.models.return_risk import predict_returns
from ordermill.plans import sql as batch_sql
from ordermill.plans.summaries import category_revenue
from tests.support import assert_same_rows, rows_of, run_sql, write_tables


@pytest.fixture(params=["sample_tables", "large_tables"])
def shop_tables(request) -> str:
    return request.getfixturevalue(request.param)


def area_under_roc(labels: list[bool], scores: list[float]) -> float:
    ranks = pd.Series(scores).rank()
    num_positives = sum(labels)
    u_statistic = ranks[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def split_purchases_by_time(tables: str) -> tuple[dict[str, set], dict[str, set]]:
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, in_training in run_sql(tables, sql.PURCHASES):
        (train if in_training else holdout)[customer].add(product)
    return train, holdout


def recommendations(spark, tables: str) -> dict[str, list[tuple]]:
    recs = defaultdict(list)
    for customer, *entry in rows_of(queries.product_recommendations(spark, tables)):
        recs[customer].append(tuple(entry))
    return recs


def test_return_risk_scores_every_new_order(spark, tables):
    rows = rows_of(queries.return_risk_model(spark, tables))
    assert_same_rows(
        [row[:2] for row in rows], run_sql(tables, sql.SCORED_ORDER_LABELS)
    )
    assert all(0 <= row[2] <= 1 for row in rows)


def test_return_risk_meets_auc_and_calibration_thresholds(spark, shop_tables):
    _, labels, probs = map(
        list, zip(*rows_of(queries.return_risk_model(spark, shop_tables)))
    )
    [(training_rate,)] = run_sql(shop_tables, sql.TRAINING_RETURN_RATE)
    assert area_under_roc(labels, probs) >= 0.62
    assert np.mean(probs) == pytest.approx(training_rate, abs=0.05)


def test_return_risk_has_no_label_leakage(spark, sample_tables):
    shop = Shop.from_tables(spark, sample_tables)
    scoring_start = date(2025, 7, 1)
    scored_df = shop.published_orders.where(F.col("order_date") >= scoring_start)
    masked_shop = shop.replacing(
        returns=shop.returns.join(scored_df, "order_id", "left_anti")
    )
    assert_same_rows(
        rows_of(
            predict_returns(masked_shop, scoring_start),
            "order_id",
            "return_probability",
        ),
        rows_of(predict_returns(shop, scoring_start), "order_id", "return_probability"),
    )


def test_churn_scores_every_buyer(spark, tables):
    rows = rows_of(queries.customer_churn_model(spark, tables))
    assert_same_rows([row[:4] for row in rows], run_sql(tables, sql.CHURN_LABELS))
    assert all(0 <= row[4] <= 1 for row in rows)


def test_churn_meets_auc_and_calibration_thresholds(spark, shop_tables):
    *_, labels, probs = map(
        list, zip(*rows_of(queries.customer_churn_model(spark, shop_tables)))
    )
    assert area_under_roc(labels, probs) >= 0.8
    assert np.mean(probs) == pytest.approx(np.mean(labels), abs=0.15)


def test_churn_ignores_orders_after_cutoff(spark, sample_tables):
    shop = Shop.from_tables(spark, sample_tables)
    cutoff = date(2025, 6, 30)
    history_df = shop.published_orders.where(F.col("order_date") <= cutoff)
    masked_shop = shop.replacing(published_orders=history_df)
    assert_same_rows(
        rows_of(predict_churn(masked_shop, cutoff), "customer_id", "churn_probability"),
        rows_of(predict_churn(shop, cutoff), "customer_id", "churn_probability"),
    )


def test_segments_cover_every_buyer_and_match_for_identical_features(spark, tables):
    rows = rows_of(queries.customer_segments(spark, tables))
    assert_same_rows([row[:4] for row in rows], run_sql(tables, sql.BUYER_BEHAVIOUR))
    assert {row[4] for row in rows} <= set(range(5))
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})


def test_segments_are_compact(spark, shop_tables):
    rows = rows_of(queries.customer_segments(spark, shop_tables))
    features = np.array(
        [(math.log(n), math.log1p(spend), share) for _, n, spend, share, _ in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), segments]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.95
    assert assigned_sq_distances.sum() <= 0.4 * (features**2).sum()


def test_segments_handle_fewer_distinct_points_than_clusters(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        raw_orders=[
            (f"O{n}", f"C{n}", None, None, "9" if n else "500", None) for n in range(3)
        ],
        raw_order_items=[("L", f"O{n}", None, None, None, None) for n in range(3)],
    )
    segments = rows_of(
        queries.customer_segments(spark, tables), "customer_id", "segment"
    )
    assert segments == [("C0", 1), ("C1", 0), ("C2", 0)]


def test_recommendations_rank_top_ten_unpurchased_products(spark, tables):
    train, _ = split_purchases_by_time(tables)
    catalogue = set().union(*train.values())
    recs = recommendations(spark, tables)
    assert set(recs) <= set(train)
    for customer, purchased in train.items():
        entries = recs[customer]
        expected_count = min(10, len(catalogue - purchased))
        assert [rank for rank, _, _ in entries] == list(range(1, expected_count + 1))
        assert (
            len({product for _, product, _ in entries} & (catalogue - purchased))
            == expected_count
        )
        scores = [score for _, _, score in entries]
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


@pytest.mark.parametrize("block_size", [3, 1000])
def test_recommendations_match_brute_force_scoring(
    spark, awkward_tables, monkeypatch, block_size
):
    monkeypatch.setattr("ordermill.models.recommendations.BLOCK_SIZE", block_size)
    train, _ = split_purchases_by_time(awkward_tables)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    category_rows = run_sql(
        awkward_tables,
        f"""{batch_sql.SHOP_CTES} SELECT product_id, category FROM lines WHERE order_date < '2025-07-01'
        GROUP BY ALL ORDER BY count(DISTINCT customer_id), category DESC""",
    )
    categories = dict(category_rows)

    def score(purchased: set, product: str) -> float:
        same_category = [
            other for other in buyer_counts if categories[other] == categories[product]
        ]
        affinity = len(purchased & set(same_category)) / sum(
            buyer_counts[other] for other in same_category
        )
        return buyer_counts[product] * (
            affinity + PRIOR_PURCHASES / buyer_counts.total()
        )

    recs = recommendations(spark, awkward_tables)
    for customer, purchased in train.items():
        ranked = sorted(
            set(buyer_counts) - purchased,
            key=lambda product: (-score(purchased, product), product),
        )
        assert [product for _, product, _ in recs[customer]] == ranked[:10]


def test_recommendations_outperform_popularity_baseline(spark, shop_tables):
    train, holdout = split_purchases_by_time(shop_tables)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recs = recommendations(spark, shop_tables)
    hits = baseline_hits = 0
    for customer, purchased in train.items():
        best_sellers = [
            p for p in by_popularity[: len(purchased) + 10] if p not in purchased
        ][:10]
        baseline_hits += not holdout[customer].isdisjoint(best_sellers)
        hits += not holdout[customer].isdisjoint(
            product for _, product, _ in recs[customer]
        )
    assert hits > 1.2 * baseline_hits


def test_forecast_covers_every_category_with_history(spark, tables):
    rows = rows_of(queries.category_revenue_forecast(spark, tables))
    actuals = run_sql(tables, sql.FORECAST_ACTUALS)
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in actuals])
    assert all(0 <= row[3] < math.inf for row in rows)


def test_forecast_outperforms_naive_baseline(spark, shop_tables):
    rows = rows_of(queries.category_revenue_forecast(spark, shop_tables))
    model_error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    naive_error = sum(
        abs(row[2] - row[3]) for row in run_sql(shop_tables, sql.FORECAST_ACTUALS)
    )
    assert model_error <= 0.8 * naive_error


def test_forecast_captures_overall_seasonality_and_ignores_outlier_month(spark):
    monthly_revenue = {
        (year, month, category): 200.0 if month == 12 else 100.0
        for year in (2023, 2024, 2025)
        for month in range(1, 13)
        for category in map(str, range(100))
    }
    monthly_revenue[2024, 10, "0"] = 1000.0
    revenue_df = spark.createDataFrame(
        [(*key, amount) for key, amount in monthly_revenue.items()],
        "order_year int, order_month int, category string, category_revenue double",
    )
    forecast_df = forecast_revenue(
        revenue_df, date(2023, 1, 1), date(2025, 9, 1)
    ).where("category = '0'")
    by_month = [
        amount for _, amount in rows_of(forecast_df, "month_start", "forecast_revenue")
    ]
    assert by_month == pytest.approx([100, 100, 200], rel=0.1)


def test_forecast_ignores_revenue_after_cutoff(spark, sample_tables):
    revenue_df = category_revenue(Shop.from_tables(spark, sample_tables).lines)
    history_df = revenue_df.where("order_year * 100 + order_month <= 202509")
    forecasts = [
        forecast_revenue(df, date(2023, 1, 1), date(2025, 9, 1)).drop("actual_revenue")
        for df in (revenue_df, history_df)
    ]
    assert_same_rows(*map(rows_of, forecasts))


def test_abuse_scores_are_finite_for_every_buyer(spark, tables):
    rows = rows_of(
        queries.refund_abuse_scores(spark, tables), "customer_id", "abuse_score"
    )
    buyers = run_sql(
        tables, f"{batch_sql.SHOP_CTES} SELECT DISTINCT customer_id FROM grain"
    )
    assert_same_rows([row[:1] for row in rows], buyers)
    assert all(0 <= score < math.inf for _, score in rows)


def test_abuse_scores_rank_buyers_by_signal_strength(spark, tmp_path):
    # Synthetic buyers: (order count, return count, refund amount on an order total of 100).
    buyers = {
        "busy": (900, 90, 50),
        "serial": (20, 20, 50),
        "once": (1, 1, 50),
        "greedy": (50, 5, 150),
    }
    orders, items, returns = [], [], []
    for buyer, (order_count, return_count, refund) in buyers.items():
        for n in range(order_count):
            orders.append((f"{buyer}{n}", buyer, None, None, "100", None))
            items.append(("L", f"{buyer}{n}", None, None, None, None))
        returns += [
            (f"R{n}", f"{buyer}{n}", None, None, str(refund))
            for n in range(return_count)
        ]
    tables = write_tables(
        tmp_path, raw_orders=orders, raw_order_items=items, raw_returns=returns
    )
    results = {
        row.customer_id: row
        for row in queries.refund_abuse_scores(spark, tables).collect()
    }
    ranking = sorted(results, key=lambda buyer: -results[buyer].abuse_score)
    assert ranking == ["serial", "greedy", "once", "busy"]
    signals = [results[buyer].main_signal for buyer in ranking]
    assert signals == ["frequent_returns", "excess_refunds", "frequent_returns", None]
