"""Test connected components, sigma clipping, itemsets and co-occurrence against brute force."""

import random
from collections import Counter, defaultdict
from itertools import permutations
from math import ceil, isfinite
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from ordermill.audits.queries import unit_price_outliers
from ordermill.operators.components import find_connected_components
from ordermill.operators.cooccurrence import top_cooccurring_items
from ordermill.operators.itemsets import find_frequent_itemsets
from ordermill.operators.outliers import find_sigma_outliers
from ordermill.plans.sql import ORDER_ITEMS_CLEANED
from ordermill.reports.queries import frequent_product_sets
from ordermill.reports.sql import BASKETS
from tests.support import assert_same_rows, rows_of, run_sql


def create_basket_items_df(spark, baskets: list[set[str]]):
    rows = [
        (f"B{index}", item) for index, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "basket string, item string")


def find_roots_by_label_propagation(edges: list[tuple]) -> list[tuple]:
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [(node, root) for node, root in labels.items() if node != root]


def sigma_clip(values: list[float]) -> tuple[dict[float, int], float]:
    outlier_iterations, iteration = {}, 0
    while True:
        mean, threshold = fmean(values), 4 * pstdev(values) + 0.01
        outliers = {value for value in values if abs(value - mean) > threshold}
        if not outliers:
            return outlier_iterations, mean
        iteration += 1
        outlier_iterations |= dict.fromkeys(outliers, iteration)
        values = [value for value in values if value not in outliers]


def sets_by_intersection(
    baskets_by_item: dict[str, set], min_support: int
) -> dict[tuple, int]:
    frequent_items = {
        item: baskets
        for item, baskets in baskets_by_item.items()
        if len(baskets) >= min_support
    }
    support_counts, current_itemsets = {}, {
        (item,): baskets for item, baskets in frequent_items.items()
    }
    while current_itemsets:
        current_itemsets = {
            (*itemset, item): baskets & item_baskets
            for itemset, baskets in current_itemsets.items()
            for item, item_baskets in frequent_items.items()
            if item > itemset[-1] and len(baskets & item_baskets) >= min_support
        }
        support_counts |= {
            itemset: len(baskets) for itemset, baskets in current_itemsets.items()
        }
    return support_counts


def brute_force_top_associations(
    baskets: list[set[str]], top_k: int, min_support: int
) -> list[tuple]:
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    ranked_by_item = defaultdict(list)
    for (item, other), n in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        if n >= min_support:
            ranked_by_item[item].append((other, n))
    return [
        (
            item,
            rank,
            other,
            n,
            n / item_counts[item],
            n / item_counts[item] / (item_counts[other] / len(baskets)),
        )
        for item, candidates in ranked_by_item.items()
        for rank, (other, n) in enumerate(candidates[:top_k], start=1)
    ]


def test_connected_components_of_path_star_and_random_graphs(spark, as_on_a_cluster):
    rng = random.Random(3)
    path_nodes = rng.sample(range(300), 300)
    edges = list(zip(path_nodes, path_nodes[1:]))
    edges += [(n, n + 1) for n in range(1000, 1100)]
    edges += [(2500, leaf) for leaf in range(2000, 3000)]
    edges += [tuple(rng.choices(range(5000, 5400), k=2)) for _ in range(250)]
    ignored_edges = [(None, 1), (7000, 7000)]
    components_df = find_connected_components(
        spark.createDataFrame(edges + ignored_edges, "a int, b int")
    )
    assert_same_rows(components_df.collect(), find_roots_by_label_propagation(edges))


def test_price_outliers(spark, tables):
    items_by_product = defaultdict(list)
    for item_id, _, product_id, _, price, _ in run_sql(tables, ORDER_ITEMS_CLEANED):
        if (product_id or "").strip(" ") and price is not None and isfinite(price):
            items_by_product[product_id].append((item_id, price))
    expected = []
    for product_id, item_prices in items_by_product.items():
        outliers, mean = sigma_clip([price for _, price in item_prices])
        expected += [
            (item_id, product_id, p, outliers[p], mean)
            for item_id, p in item_prices
            if p in outliers
        ]
    assert_same_rows(unit_price_outliers(spark, tables).collect(), expected)


def test_sigma_clipping_detects_masked_outliers(spark):
    groups = {
        "masked": [10.0] * 60 + [10.01] * 40 + [11.0, 1e3, 1e6, 1e9],
        "large and steady": [1e9 + 0.25] * 200 + [1e9 + 0.5] * 200 + [1e9 + 2],
        "spread": [n / 7 for n in range(300)] + [-5e3, 9e5],
        "single": [3.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    outliers_df = find_sigma_outliers(
        spark.createDataFrame(rows, "g string, v double"), "g", "v", 4, 0.01
    )
    expected = []
    for name, values in groups.items():
        outliers, mean = sigma_clip(values)
        expected += [
            (name, value, iteration, mean) for value, iteration in outliers.items()
        ]
    assert max(row[2] for row in expected) == 4
    assert_same_rows(outliers_df.collect(), expected)


@pytest.mark.parametrize("absurd", [1e6, 1e160, 1.7e308, -1.7e308])
def test_extreme_price_does_not_mask_other_outliers(spark, absurd):
    rows = [("P1", price) for price in [10.0] * 50 + [1000.0, absurd, absurd]]
    outliers_df = find_sigma_outliers(
        spark.createDataFrame(rows, "g string, v double"), "g", "v", 4, 0.01
    )
    assert_same_rows(
        outliers_df.collect(), [("P1", absurd, 1, 10.0), ("P1", 1000.0, 2, 10.0)]
    )


def test_frequent_product_sets(spark, tables):
    orders_by_product = defaultdict(set)
    for order_id, product_id in run_sql(tables, BASKETS):
        orders_by_product[product_id].add(order_id)
    num_orders = len(set().union(*orders_by_product.values()))
    support_counts = sets_by_intersection(
        orders_by_product, max(5, ceil(num_orders / 1000))
    )
    expected = [
        (",".join(itemset), len(itemset), n, n / num_orders)
        for itemset, n in support_counts.items()
    ]
    assert_same_rows(frequent_product_sets(spark, tables).collect(), expected)


def test_frequent_itemsets_have_no_size_limit(spark):
    itemset = set("abcdefg")
    result_rows = find_frequent_itemsets(
        create_basket_items_df(spark, [itemset] * 3 + [itemset | {"x"}, {"a", "x"}]), 4
    ).collect()
    assert len(result_rows) == 2**7 - 7 - 1
    assert {row.baskets for row in result_rows} == {4}


@pytest.mark.parametrize(
    ("large_baskets", "sizes"),
    [
        (0, (40, 90)),
        (2, (40, 90)),
        (5, (40, 90)),
        (80, (9, 25)),
        (200, (9, 11)),
        (150, (9, 90)),
    ],
)
def test_cooccurrence_is_exact_with_large_baskets(spark, large_baskets, sizes):
    rng = random.Random(large_baskets)
    product_ids = [f"P{n}" for n in range(90)]
    baskets = [set(rng.sample(product_ids[:30], rng.randint(1, 4))) for _ in range(200)]
    baskets += [
        set(rng.sample(product_ids, rng.randint(*sizes))) for _ in range(large_baskets)
    ]
    result_df = top_cooccurring_items(
        create_basket_items_df(spark, baskets), 5, 3, tile_size=8
    )
    assert_same_rows(result_df.collect(), brute_force_top_associations(baskets, 5, 3))


@pytest.mark.parametrize(("baskets", "catalogue"), [(3, 200_000), (100, 20_000)])
def test_full_catalogue_baskets_avoid_pair_explosion(spark, baskets, catalogue):
    basket_items_df = spark.range(baskets * catalogue).select(
        F.floor(F.col("id") / catalogue).alias("basket"),
        (F.col("id") % catalogue).alias("item"),
    )
    counts_df = (
        top_cooccurring_items(basket_items_df, 5, 3)
        .groupBy("companion", "together")
        .count()
    )
    assert rows_of(counts_df) == [
        *((n, baskets, catalogue - 1) for n in range(5)),
        (5, baskets, 5),
    ]
