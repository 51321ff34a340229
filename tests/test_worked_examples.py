"""Tests for audit and report queries on small inputs with hand-calculated expected results.

All test data is synthetic, including the email addresses.
"""

from datetime import date, datetime

import pytest

from ordermill.audits import queries as audits
from ordermill.reports import queries as reports
from tests.support import customer, item, order, refund, rows_of, write_tables

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))


def make_line_item(
    item_id, order_id, product_id="P1", price="100", category="toys", quantity="1"
) -> tuple:
    return item_id, order_id, product_id, quantity, price, category


def make_return(
    return_id, order_id, return_date="2024-03-01", amount="10", reason="broken"
) -> tuple:
    return return_id, order_id, return_date, reason, amount


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on raw rows, defaulting to one line item per order."""

    def run_query(
        query, orders=(), items=None, customers=(), returns=(), **extra_tables
    ) -> list[tuple]:
        if items is None:
            items = [item(order_id) for order_id in {row[0] for row in orders}]
        raw_rows = {
            "orders": orders,
            "order_items": items,
            "customers": customers,
            "returns": returns,
        }
        tables = write_tables(
            tmp_path,
            **{f"raw_{name}": raw_rows[name] for name in raw_rows},
            **extra_tables,
        )
        return rows_of(query(spark, tables))

    return run_query


def test_rejection_summary_counts_row_under_each_reason(run):
    orders = [
        order("O1"),
        *2 * [order("O2", day="never")],
        order("O3", day="never", total=" "),
    ]
    actual = run(audits.rejection_reason_summary, orders, items=[])
    assert [row for row in actual if row[2]] == [
        ("raw_orders", "invalid_order_date", 3, 2, 0.75),
        ("raw_orders", "missing_total_amount", 1, 0, 0.25),
    ]
    assert len(actual) == 16
    assert {row[2:] for row in actual if row[0] == "raw_returns"} == {(0, 0, None)}


def test_reconciliation_counts_rejected_duplicate_used_and_unused_rows(run):
    orders = [
        order("O1"),
        order("O1", total="100.0"),
        order("O2", "C2", total="-1"),
        order(None),
    ]
    items = [
        item("O1"),
        item("O1", "Toys"),
        item("O2"),
        item("O9"),
        item("O1", price="dear"),
    ]
    customers = [customer("C1"), customer("C2")]
    returns = 3 * [refund("O1", "5")]
    assert run(audits.row_reconciliation, orders, items, customers, returns) == [
        ("raw_customers", 2, 0, 0, 1, 1),
        ("raw_order_items", 5, 1, 0, 2, 2),
        ("raw_orders", 4, 1, 1, 1, 1),
        ("raw_returns", 3, 0, 2, 1, 0),
    ]


def test_column_profile_distinguishes_missing_values_padding_and_date_formats(run):
    order_dates = [
        None,
        "",
        "  ",
        " 2024-01-05",
        "2024-01-05",
        "2024-01-05",
        "06/01/2024",
        "2024-02-30",
    ]
    orders = [order("é🙂", day=day) for day in order_dates]
    profiles = {row[:2]: row[2:] for row in run(audits.raw_column_profile, orders)}
    assert len(profiles) == 22
    assert profiles["raw_orders", "order_date"] == (8, 2, 1, 1, 5, 11, 2, 1)
    assert profiles["raw_orders", "order_id"] == (8, 0, 0, 0, 1, 2, None, None)
    assert profiles["raw_returns", "return_date"] == (0, 0, 0, 0, 0, None, 0, 0)


def test_conflicting_keys_list_differing_columns(run):
    orders = [order("O1"), order("O1", day="01/01/2024"), *2 * [order("O3")]]
    orders += [order("O2", total="NaN"), order("O2", "C2", total="NaN", day=None)]
    assert run(audits.conflicting_keys, orders) == [
        ("raw_orders", "O1", 2, 1, ""),
        ("raw_orders", "O2", 2, 2, "customer_id,order_date"),
    ]


def test_unmatched_references_report_first_applicable_cause(run):
    orders = [order("O1"), order("o1", total=None), order("O2", "C9")]
    items = [item("o1"), item(" o2"), item(" o2", price="5"), item("O1")]
    customers = [customer("C1")]
    returns = [refund("O7", "1")]
    assert run(audits.unmatched_references, orders, items, customers, returns) == [
        ("item_order", " o2", 2, "spelling"),
        ("item_order", "o1", 1, "parent_rejected"),
        ("order_customer", "C9", 1, "never_delivered"),
        ("return_order", "O7", 1, "never_delivered"),
    ]


def test_unpublished_orders_report_exclusion_cause(run):
    orders = [
        order("O1"),
        order("O2"),
        order("O3", discount="10"),
        order("O4", discount="120"),
    ]
    items = [
        item("O1"),
        item("O3", quantity="three"),
        item("O4"),
        item("O4", price="$1"),
    ]
    assert run(audits.unpublished_orders, orders, items) == [
        ("O2", 100.0, 0, 0, "no_lines"),
        ("O3", 90.0, 0, 1, "lines_rejected"),
        ("O4", -20.0, 1, 1, "negative_net"),
    ]


def test_orphaned_item_is_relinked_only_if_exactly_one_order_matches(run):
    orders = [
        order("A1"),
        order("B1"),
        order("b1"),
        order("C1"),
        order("c1", total="lots"),
    ]
    items = [
        make_line_item("L1", " a1", price="2.5", quantity="3"),
        make_line_item("L2", "B1 "),
        make_line_item("L3", "c1"),
    ]
    assert run(audits.orphaned_items_relink, orders, items) == [
        ("L1", " a1", "A1", 7.5)
    ]


def test_order_totals_are_compared_with_line_items_before_discounts(run):
    orders = [
        order("O1", discount="50"),
        order("O2"),
        order("O2", total="120"),
        order("O3"),
    ]
    items = [
        item("O1"),
        item("O2", price="33.33", quantity="3"),
        item("O2", price=None),
    ]
    assert run(
        audits.order_total_mismatches, orders, [*items, item("O3", quantity=None)]
    ) == [
        ("O2", 100.0, 99.99, 0.01, 2, 1),
        ("O3", 100.0, 0.0, 100.0, 1, 1),
    ]


def test_detects_cumulative_and_single_refund_overruns(run):
    amounts = {
        "O1": ["60", "60"],
        "O2": ["130", "-10", None],
        "O3": ["100"],
        "O4": ["130", "-40"],
    }
    returns = [
        make_return(f"R{n}", order_id, amount=amount)
        for order_id in amounts
        for n, amount in enumerate(amounts[order_id])
    ]
    assert run(
        audits.cumulative_refund_overruns, list(map(order, amounts)), returns=returns
    ) == [
        ("O1", "C1", 100.0, 2, 120.0, 20.0, False),
        ("O2", "C1", 100.0, 3, 120.0, 20.0, True),
    ]


def test_only_strictly_earlier_dates_are_violations(run):
    orders = [
        order("O1", day="2019-12-29"),
        order("O2", day="2020-01-01"),
        order("O3", day=None),
    ]
    returns = [
        make_return("R1", "O2", "31/12/2019"),
        make_return("R2", "O2", "2020-01-01"),
    ]
    returns.append(make_return("R3", "O3", "1970-01-01"))
    assert run(
        audits.date_sequence_violations, orders, None, [customer("C1")], returns
    ) == [
        ("order_before_signup", "O1", "O1", date(2019, 12, 29), date(2020, 1, 1), 3),
        ("return_before_order", "R1", "O2", date(2019, 12, 31), date(2020, 1, 1), 1),
    ]


def test_category_backfill_uses_most_frequent_category_per_product(run):
    categories = {
        "P1": [None, "toys", "Toys ", "books"],
        "P2": [" ", "toys", "books"],
        " ": [None, "a"],
    }
    items = [
        make_line_item(f"L{n}", "O1", product_id, category=category)
        for product_id in categories
        for n, category in enumerate(categories[product_id])
    ]
    assert run(audits.category_backfill, items=items) == [
        ("L0", "O1", " ", "unknown", 0, 0),
        ("L0", "O1", "P1", "toys", 2, 3),
        ("L0", "O1", "P2", "books", 1, 2),
    ]


def test_replay_repairs_only_unambiguous_format_errors(run):
    orders = [
        order("O1", day=" 5/1/2024 00:00:00", total="$5,25", discount="10%"),
        order("O2", day="2024/2/30", total="$7"),
        order("O3", total="1,000"),
        order("O4"),
    ]
    assert run(audits.rejected_orders_replay, orders) == [
        ("O1", "C1", "2024-01-05", "paid", "5.25", "10", True, None),
        ("O2", "C1", "2024/2/30", "paid", "7", None, False, "invalid_order_date"),
        (
            "O3",
            "C1",
            "2024-01-01",
            "paid",
            "1,000",
            None,
            False,
            "invalid_numeric_total_amount",
        ),
    ]


def test_daily_revenue_period_bounds_are_inclusive(run):
    order_dates = ["2025-10-14", "2025-10-15", "2025-10-15", "2026-01-01", None]
    orders = [order(f"O{n}", day=day) for n, day in enumerate(order_dates)]
    items = [
        *(item(row[0]) for row in orders),
        item("O1", price="0.5"),
        item("O9", price=None),
    ]
    orders.append(order("O9", "C9", day="2025-12-31"))
    assert run(reports.daily_revenue_for_period, orders, items, [customer("C1")]) == [
        (date(2025, 10, 15), "Aland", 3, 2, 1, 200.5),
        (date(2025, 12, 31), None, 1, 1, 1, None),
    ]


def test_refunds_are_booked_in_return_month(run):
    orders = [
        order("O1", discount="10"),
        order("O2", day="2024-04-09"),
        order("O3", day=None),
    ]
    returns = [
        make_return("R1", "O1", "2024-02-29", "30"),
        make_return("R2", "O1", None, None),
    ]
    assert run(
        reports.monthly_revenue_after_refunds, orders, None, [customer("C1")], returns
    ) == [
        ("Aland", None, 100.0, 0.0, 100.0, None, None),
        ("Aland", JANUARY, 90.0, 0.0, 90.0, 90.0, None),
        ("Aland", FEBRUARY, 0.0, 30.0, -30.0, 60.0, 90.0),
        ("Aland", APRIL, 100.0, 0.0, 100.0, 160.0, None),
    ]


def test_net_revenue_and_refunds_are_prorated_by_line_amount(run):
    orders = [order("O1", discount="20"), order("O2", total="7")]
    items = [
        item("O1", price="75"),
        item("O1", "books", price="25"),
        item("O1", "games", price="-5"),
    ]
    items.append(item("O2", price=None))
    assert run(
        reports.category_net_revenue, orders, items, returns=[refund("O1", "40")]
    ) == [
        (2024, 1, "books", 1, 20.0, 10.0),
        (2024, 1, "toys", 1, 60.0, 30.0),
        (2024, 1, "unknown", 1, 7.0, 0.0),
    ]


def test_cube_distinguishes_subtotals_from_null_dimension_values(run):
    orders = [
        order("O1"),
        order("O2", day="2025-01-01", total="50"),
        order("O3", "C9", total="1"),
    ]
    returns = [refund("O1", "1"), refund("O1", "2")]
    actual = run(
        reports.revenue_and_returns_cube, orders, None, [customer("C1")], returns
    )
    assert [
        sum(row[0] == grouping_id for row in actual) for grouping_id in range(8)
    ] == [3, 2, 3, 2, 3, 2, 2, 1]
    assert actual[-5:] == [
        (5, None, None, None, 1, 1, 1.0, 0, 0.0),
        (5, None, "gold", None, 2, 1, 150.0, 1, 0.5),
        (6, None, None, 2024, 2, 2, 101.0, 1, 0.5),
        (6, None, None, 2025, 1, 1, 50.0, 0, 0.0),
        (7, None, None, None, 3, 2, 151.0, 1, 0.333333),
    ]


def test_customer_value_counts_each_order_once_per_category(run):
    orders = [
        order("O1"),
        order("O2", day="2024-03-01", discount="25"),
        order("O3", "C9"),
    ]
    items = [item("O1"), item("O1", price="1"), item("O2", "books"), item("O3")]
    customers = [customer("C1"), customer("C2")]
    returns = [refund("O1", "30"), refund("O1", "-5")]
    assert run(reports.customer_value_summary, orders, items, customers, returns) == [
        ("C1", 2, JANUARY, MARCH, 175.0, 1, 25.0, "books"),
        ("C2", 0, None, None, 0.0, 0, 0.0, None),
    ]


def test_signup_cohort_includes_customers_without_orders(run):
    signups = [
        ("C1", "2024-01-31"),
        ("C1", "2024-02-02"),
        ("C2", "2024-01-05"),
        ("C3", None),
    ]
    customers = [
        (customer_id, day, *customer(customer_id)[2:]) for customer_id, day in signups
    ]
    order_dates = ["2023-12-31", "2024-01-02", "2024-03-01", "2024-03-31"]
    orders = [
        *(order(f"O{n}", day=day) for n, day in enumerate(order_dates)),
        order("O9", "C3"),
    ]
    assert run(reports.signup_cohort_retention, orders, None, customers) == [
        (JANUARY, 0, 2, 1, 0.5, 100.0),
        (JANUARY, 2, 2, 1, 0.5, 200.0),
    ]


def test_top_products_rank_by_revenue_then_product_id(run):
    items = [make_line_item(f"L{n}", "O1", f"P{n}", "5") for n in range(2, 13)]
    items += [
        make_line_item("La", "O1", price="6"),
        make_line_item("Lb", "O2", price="4"),
        make_line_item("Lc", "O2", " ", "99"),
    ]
    orders = [order("O1"), order("O2")]
    returns = [refund("O2", None)]
    actual = run(reports.top_products_with_return_rates, orders, items, returns=returns)
    tied_products = enumerate((10, 11, 12, 2, 3, 4, 5, 6, 7), start=2)
    assert actual == [
        (2024, "toys", 1, "P1", 10.0, 2, 1, 0.5),
        *((2024, "toys", rank, f"P{n}", 5.0, 1, 0, 0.0) for rank, n in tied_products),
    ]


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(run):
    items = [
        make_line_item(f"L{n}", "O1", f"P{n}", price)
        for n, price in enumerate(["50", "30", "15", "5", "-9"])
    ]
    assert run(reports.product_revenue_classes, [order("O1")], items) == [
        ("toys", 1, "P0", 50.0, 0.5, "A"),
        ("toys", 2, "P1", 30.0, 0.8, "A"),
        ("toys", 3, "P2", 15.0, 0.95, "B"),
        ("toys", 4, "P3", 5.0, 1.0, "C"),
        ("toys", 5, "P4", -9.0, 1.0, "C"),
    ]


def test_return_lags_have_exact_quantiles(run):
    returns = [
        make_return(f"R{lag}", "O1", f"2024-01-{1 + lag:02}", reason=" Late")
        for lag in (0, 2, 5, 13)
    ]
    returns += [
        make_return("Ra", "O1", "2023-12-31"),
        make_return("Rb", "O1", "2024-01-04", reason=None),
    ]
    assert run(reports.return_lag_by_reason, [order("O1")], returns=returns) == [
        ("late", 4, 5.0, 2, 13),
        ("unknown", 1, 3.0, 3, 3),
    ]


def test_revenue_bridge_decomposes_year_over_year_change(run):
    orders = [
        order("old", day="2023-01-09"),
        order("new"),
        order("alone", day="2024-02-01"),
    ]
    sales = [
        ("old", "P1", "10", "2"),
        ("new", "P1", "12", "3"),
        ("old", "P2", "7", "1"),
    ]
    sales += [
        ("new", "P3", "5", "1"),
        ("old", "P4", "1", "-1"),
        ("new", "P4", "1", "1"),
    ]
    items = [
        make_line_item("L", order_id, product_id, price, quantity=quantity)
        for order_id, product_id, price, quantity in sales
    ]
    items += [make_line_item("L", "new", " ", "0.5"), item("alone")]
    assert run(reports.category_revenue_bridge, orders, items) == [
        (JANUARY, "toys", 26.0, 42.5, 6.0, 10.0, 5.0, -7.0, 2.5)
    ]


def test_refund_reserve_applies_historical_development_factors_to_recent_months(run):
    orders = [order(f"O{month}", day=f"2025-{month:02}-01") for month in (6, 11, 12)]
    refunds = [
        ("O6", "06", "10"),
        ("O6", "07", "10"),
        ("O6", "08", "20"),
        ("O6", "12", "99"),
    ]
    refunds += [
        ("O11", "11", "30"),
        ("O11", "12", "10"),
        ("O12", "12", "8"),
        ("O12", "11", "50"),
    ]
    returns = [
        make_return("R", order_id, f"2025-{month}-20", amount)
        for order_id, month, amount in refunds
    ]
    assert run(reports.refund_reserve, orders, returns=returns) == [
        (None, date(2025, 6, 1), 6, 139.0, 1.0, 0.0),
        (None, date(2025, 11, 1), 1, 40.0, 2.0, 40.0),
        (None, date(2025, 12, 1), 0, 8.0, 3.0, 16.0),
    ]


def test_order_drops_out_of_funnel_at_first_missing_step(run):
    status_changes = [
        ("O1", " Placed", 10),
        ("O1", "paid", 5),
        ("O1", "paid", 40),
        ("O1", "dispatched", 40),
    ]
    status_changes += [
        ("O2", "placed", 0),
        ("O2", "paid", 10),
        ("O2", "delivered", 50),
        ("O3", "paid", 1),
    ]
    order_updates = [
        (
            n,
            datetime(2024, 1, 1, 9, 0, second, n),
            order_id,
            "C1",
            None,
            status,
            "1",
            None,
        )
        for n, (order_id, status, second) in enumerate(status_changes)
    ]
    assert run(reports.order_fulfilment_funnel, order_updates=order_updates) == [
        (JANUARY, 1, "placed", 2, 1.0, None, None),
        (JANUARY, 2, "paid", 2, 1.0, 20.0, 30),
        (JANUARY, 3, "dispatched", 1, 0.5, 0.0, 0),
        (JANUARY, 4, "delivered", 0, 0.0, None, None),
    ]


def test_drift_is_max_distance_between_file_and_baseline_distributions(run):
    baseline = [order(f"O{total}", total=total) for total in "1234"]
    csv_lines = [
        "header",
        "A,C1,,PAID,3.5,0",
        "B,C1,,,9,0",
        "B,C1,,,9.0,0",
        "C,C1,,paid,NaN,NaN",
    ]
    file_lines = [
        *(("a", n, text) for n, text in enumerate([*csv_lines, "D,C1,,paid,NaN,"])),
        ("b", 1, "h"),
    ]
    assert run(audits.order_file_drift, baseline, order_file_lines=file_lines) == [
        ("a", "discount_pct", 3, 4, 0.0),
        ("a", "status", 4, 4, 0.25),
        ("a", "total_amount", 2, 4, 0.75),
        *(
            ("b", column, 0, 4, None)
            for column in ("discount_pct", "status", "total_amount")
        ),
    ]


def test_fact_rows_reference_customer_version_valid_on_order_date(run):
    order_dates = {"O1": "2024-01-01", "O2": "2024-01-02", "O3": None}
    orders = [
        *(order(order_id, day=day) for order_id, day in order_dates.items()),
        order("O4", "C9"),
    ]
    items = [
        make_line_item("L1", "O1", "b"),
        make_line_item("L2", "O2", "B"),
        make_line_item("L3", "O3", " "),
        make_line_item("L4", "O4", "b"),
    ]
    tier_update = (1, datetime(2024, 1, 1, 12), *customer("C1", tier="silver"))
    actual = run(
        reports.sales_star_schema,
        orders,
        items,
        [customer("C1")],
        customer_updates=[tier_update],
    )
    assert [row[1:5] for row in actual] == [
        ("L1", 20240101, 1, 2),
        ("L2", 20240102, 2, 1),
        ("L3", 0, 2, 0),
        ("L4", 20240101, 0, 2),
    ]
