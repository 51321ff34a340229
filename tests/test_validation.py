"""Tests for validation, cleaning and FeedValidator on small, easily verified inputs."""

from datetime import date

import pytest

from ordermill import Feed, Field
from ordermill.operators.validation import (
    DATE,
    NUMBER,
    REASON,
    ROW_ID,
    FeedValidator,
    clean,
    rejected_rows,
)
from ordermill.plans.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS
from ordermill.sources.workspace import materialize
from tests.support import get_final_plan, rows_of


def raw(spark, feed, *rows):
    return spark.createDataFrame(list(rows), feed.text_schema)


def test_rejected_rows_keep_raw_values_and_list_all_reasons(spark):
    orders_df = raw(
        spark,
        ORDERS,
        (None, "C1", "2024-02-30", "paid", " ", "5"),
        ("O2", "  ", "", " Paid ", "abc", "10%"),
        ("O3", "C1", "  ", None, "-5", "120"),
    )
    assert rows_of(rejected_rows(orders_df, ORDERS).drop(ROW_ID)) == [
        (
            *(None, "C1", "2024-02-30", "paid", " ", "5"),
            "missing_required_order_id; invalid_order_date; missing_total_amount",
        ),
        (
            *("O2", "  ", None, " Paid ", "abc", "10%"),
            "missing_required_customer_id; invalid_numeric_total_amount; "
            "invalid_numeric_discount_pct",
        ),
    ]


def test_accepted_rows_cast_numeric_columns_and_keep_duplicates(spark):
    row = ("L1", "O1", "", "2.7", " 1.50", "Toys")
    validator = FeedValidator(
        raw(spark, ORDER_ITEMS, row, row, ("L2", *[None] * 5)), ORDER_ITEMS
    )
    assert rows_of(validator.accepted()) == [("L1", "O1", None, 2, 1.5, "Toys")] * 2


def test_deduplicates_after_numeric_casting_and_before_date_parsing(spark):
    orders_df = raw(
        spark,
        ORDERS,
        ("O1", "C1", "2024-01-06", "paid", "10", None),
        ("O1", "C1", "2024-01-06", "paid", "10.0", " "),
        ("O1", "C1", "06/01/2024", "paid", "10", None),
        ("O2", "C1", None, "Paid", "-10", "5"),
    )
    assert rows_of(clean(orders_df, ORDERS)) == [
        *[("O1", "C1", date(2024, 1, 6), "paid", 10.0, 0.0, False)] * 2,
        ("O2", "C1", None, "Paid", -10.0, 5.0, True),
    ]


def test_clean_handles_typed_input_and_is_idempotent(spark):
    row = ("O1", "C1", "06/01/2024", "paid", -1e21, None)
    cleaned_df = clean(spark.createDataFrame([row, row], ORDERS.typed_schema), ORDERS)
    assert rows_of(cleaned_df) == [
        ("O1", "C1", date(2024, 1, 6), "paid", -1e21, 0.0, True)
    ]
    assert rows_of(clean(cleaned_df, ORDERS)) == rows_of(cleaned_df)


def test_customer_tier_is_normalized_and_has_no_default(spark):
    customers = [
        ("C1", None, " Aland", tier, None) for tier in (" GOLD ", "gold", "  ", None)
    ]
    cleaned_df = clean(raw(spark, CUSTOMERS, *customers), CUSTOMERS)
    assert rows_of(cleaned_df, "country", "customer_tier") == [
        (" Aland", tier) for tier in (None, "", "gold", "gold")
    ]


def test_only_null_or_empty_category_defaults_to_unknown(spark):
    categories = {"L1": None, "L2": "", "L3": "  ", "L4": " Toys "}
    items = [
        (item_id, "O1", None, None, None, category)
        for item_id, category in categories.items()
    ]
    cleaned_df = clean(raw(spark, ORDER_ITEMS, *items), ORDER_ITEMS)
    actual = dict(rows_of(cleaned_df, "item_id", "category"))
    assert actual == {"L1": "unknown", "L2": "unknown", "L3": "", "L4": "toys"}


def test_validator_supports_custom_feeds(spark):
    parcels_feed = Feed(
        "parcels",
        (
            Field("parcel_id", required=True),
            Field("shipped", DATE, required=True),
            Field("weight", NUMBER, default=1.0),
        ),
        flags=(("is_heavy", "weight > 20"),),
    )
    valid = ("P1", "02/03/2025", None)
    invalid = ("P2", None, "heavy")
    result = FeedValidator(
        raw(spark, parcels_feed, valid, valid, invalid, invalid), parcels_feed
    ).cleaned_and_rejected(materialize)
    assert rows_of(result.cleaned) == [("P1", date(2025, 3, 2), 1.0, False)]
    assert (
        rows_of(result.rejected, REASON)
        == [("missing_required_shipped; invalid_numeric_weight",)] * 2
    )
    assert result.rejected.select(ROW_ID).distinct().count() == 2


def test_validation_needs_no_shuffle(spark):
    validator = FeedValidator(raw(spark, ORDERS, ("O1", *[None] * 5)), ORDERS)
    for df in (validator.accepted(), validator.rejected()):
        assert "Exchange" not in get_final_plan(df)
