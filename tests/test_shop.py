"""Test the business rules of the line table and its summaries on small datasets."""

from datetime import date

import pytest

from ordermill import Shop
from ordermill.audits.integrity import check_daily_volumes
from ordermill.plans import summaries
from ordermill.plans.enrichment import collapse_to_orders
from tests.support import (
    assert_same_rows,
    customer,
    item,
    order,
    refund,
    rows_of,
    write_tables,
)


@pytest.fixture
def shop_of(spark, tmp_path):
    """Return a Shop factory that defaults to one line item per order."""

    def make_shop(orders, items=None, customers=(), returns=()) -> Shop:
        tables = write_tables(
            tmp_path,
            raw_orders=orders,
            raw_order_items=items or [item(row[0]) for row in orders],
            raw_customers=customers,
            raw_returns=returns,
        )
        return Shop.from_tables(spark, tables)

    return make_shop


def test_orders_are_enriched_with_net_amount_month_and_customer(shop_of):
    orders = [
        order("O1", day="2024-01-01", discount="15"),
        order("O2", "stranger", day=None),
    ]
    shop = shop_of(orders, customers=[customer("C1")])
    columns = ("order_id", "net_amount", "order_year", "order_month", "country")
    assert rows_of(shop.orders_with_customers, *columns) == [
        ("O1", 85.0, 2024, 1, "Aland"),
        ("O2", 100.0, None, None, None),
    ]


def test_lines_are_routed_by_net_amount_not_negative_flag(shop_of):
    shop = shop_of(
        [
            order("O1", total="100", discount="120"),
            order("O2", total="-100", discount="120"),
            order("O3", total="-100", discount="100"),
            order("O4", total="NaN", discount=""),
        ]
    )
    columns = ("order_id", "net_amount", "is_negative_amount")
    assert rows_of(shop.negative_lines, *columns) == [("O1", -20.0, False)]
    assert_same_rows(
        rows_of(shop.lines, *columns),
        [("O2", 20.0, True), ("O3", 0.0, True), ("O4", float("nan"), False)],
    )


def test_lines_of_missing_and_rejected_orders_are_orphans(shop_of):
    orders = [
        order("kept"),
        order("negative", total="-1"),
        order("rejected", total="free"),
    ]
    shop = shop_of(
        orders, [item(id_) for id_ in ("kept", "KEPT", "negative", "rejected", "lost")]
    )
    assert rows_of(shop.orphaned_items, "order_id") == [
        ("KEPT",),
        ("lost",),
        ("rejected",),
    ]


def test_duplicate_keys_fan_out_lines_but_not_order_grain(shop_of):
    orders = [
        order("O1", total="30", discount="0"),
        order("O1", total="20", discount="50"),
    ]
    customers = [customer("C1", "Borea", "basic"), customer("C1", "Aland", "gold")]
    shop = shop_of([*orders, order("no lines")], [item("O1")], customers)
    assert shop.lines.count() == 4
    assert rows_of(
        shop.order_grain, "order_id", "net_amount", "country", "customer_tier"
    ) == [("O1", 10.0, "Aland", "gold")]


def test_order_grain_matches_collapsed_line_table(spark, awkward_tables):
    shop = Shop.from_tables(spark, awkward_tables)
    assert_same_rows(
        shop.order_grain.collect(), collapse_to_orders(shop.lines).collect()
    )


def test_lifetime_rankings_break_ties_by_customer_id(shop_of):
    spends = {"C3": "50", "C2": "50", "C10": "50", "C4": "70", "abroad": "1"}
    shop = shop_of(
        [order(buyer, buyer, total=total) for buyer, total in spends.items()],
        customers=[customer(buyer) for buyer in spends if buyer != "abroad"],
    )
    assert rows_of(
        summaries.lifetime_rankings(shop), "country", "country_rank", "customer_id"
    ) == [
        (None, 1, "abroad"),
        *(
            ("Aland", rank, buyer)
            for rank, buyer in enumerate(["C4", "C10", "C2", "C3"], start=1)
        ),
    ]


def test_rolling_7_day_window_includes_both_bounds(shop_of):
    days = ["2024-01-01", "2024-01-08", "08/01/2024", "2024-01-09", None, None]
    shop = shop_of([order(f"O{n}", day=day) for n, day in enumerate(days)])
    counts = rows_of(
        summaries.rolling_order_counts(shop), "order_id", "rolling_7_day_order_count"
    )
    assert [count for _, count in counts] == [1, 3, 3, 3, 2, 2]


def test_category_shares_ignore_discounts_and_are_null_for_zero_monthly_total(shop_of):
    shop = shop_of(
        [order("O1", day="2024-01-31", discount="50"), order("O2", day="2024-02-01")],
        [
            *(item("O1", "toys", "1", "1.005"), item("O1", "books", "3", "1.01")),
            *(item("O2", "toys", "1", "5"), item("O2", "books", "-1", "5")),
        ],
    )
    assert rows_of(summaries.category_shares(shop).drop("order_year")) == [
        (1, "books", 3.03, 4.04, 0.75),
        (1, "toys", 1.01, 4.04, 0.25),
        (2, "books", -5.0, 0.0, None),
        (2, "toys", 5.0, 0.0, None),
    ]


def test_return_rates_count_each_returned_order_once(shop_of):
    shop = shop_of(
        [order("O1"), order("O2")],
        [
            item("O1", "toys"),
            item("O1", "toys", "2"),
            item("O1", "books"),
            item("O2", "toys"),
        ],
        [customer("C1")],
        [refund("O1", None), refund("O1", "5"), refund("lost", "5")],
    )
    assert rows_of(summaries.category_return_rates(shop)) == [
        ("books", 1, 1, 1.0),
        ("toys", 2, 1, 0.5),
    ]
    assert rows_of(summaries.tier_return_rates(shop)) == [("gold", 2, 1, 0.5)]


def test_refunds_are_checked_individually_and_all_counted(shop_of):
    refunds = [
        refund("O1", amount) for amount in (None, "100", "60", "60.5", "100.01", "-1")
    ]
    shop = shop_of(
        [order("O1"), order("O2", "C2")], returns=[*refunds, refund("O2", None)]
    )
    assert rows_of(summaries.excessive_refunds(shop), "refund_amount") == [(100.01,)]
    top_customers_df = summaries.top_refunded_customers(shop).drop(
        "country", "customer_tier"
    )
    assert [tuple(row) for row in top_customers_df.collect()] == [
        ("C1", 319.51, 6),
        ("C2", None, 1),
    ]


def test_daily_volume_check_flags_anomalies_and_counts_every_order(shop_of):
    start_ordinal = date(2025, 1, 1).toordinal()
    volumes = dict.fromkeys(range(70), 30) | {3: 200, 60: 0, 62: 40, 65: 90, 75: 30}
    placeholders = {date(1970, 1, 1): 1, date(2099, 12, 31): 27}
    volumes |= {
        day.toordinal() - start_ordinal: count for day, count in placeholders.items()
    }
    orders = [
        order(f"O{day}-{n}", day=str(date.fromordinal(start_ordinal + day)))
        for day, count in volumes.items()
        for n in range(count)
    ]
    daily_df = check_daily_volumes(
        shop_of(orders), date.fromordinal(start_ordinal + 69)
    )
    assert rows_of(daily_df.filter("verdict NOT IN ('usual', 'no_history')")) == [
        (date(1970, 1, 1), 1, 0, "isolated"),
        (date(2025, 1, 4), 200, 0, "surge"),
        (date(2025, 3, 2), 0, 30, "drop"),
        (date(2025, 3, 7), 90, 30, "surge"),
        (date(2099, 12, 31), 27, 0, "isolated"),
    ]
    warmup_dates = [(date(2025, 1, day),) for day in range(1, 29) if day != 4]
    assert (
        rows_of(daily_df.filter("verdict = 'no_history'"), "order_date") == warmup_dates
    )
    assert sum(count for (count,) in rows_of(daily_df, "order_count")) == len(orders)


def test_early_outlier_date_does_not_trigger_false_surges(spark, large_tables):
    daily_df = check_daily_volumes(
        Shop.from_tables(spark, large_tables), date(2025, 12, 31)
    )
    flagged = rows_of(
        daily_df.filter("verdict IN ('surge', 'isolated')"), "order_date", "verdict"
    )
    assert flagged == [(date(1970, 1, 1), "isolated"), (date(2099, 12, 31), "isolated")]


def test_reports_on_materialized_views_do_not_rescan_source_files(
    spark, awkward_tables
):
    shop = Shop.from_tables(spark, awkward_tables)
    counts_df = summaries.rolling_order_counts(
        shop.storing("order_items", "published_orders")
    )
    assert not any(awkward_tables in file for file in counts_df.inputFiles())
    assert_same_rows(
        counts_df.collect(), summaries.rolling_order_counts(shop).collect()
    )


def test_replacing_rejects_unknown_views(shop_of):
    shop = shop_of([order("O1")])
    with pytest.raises(TypeError, match="invoices"):
        shop.replacing(invoices=shop.orders)
