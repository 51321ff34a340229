"""Test that each exact audit query matches its reference SQL."""

import pytest

from ordermill.audits import queries, sql

EXPECTED = {
    queries.rejection_reason_summary: sql.REJECTION_REASON_SUMMARY,
    queries.row_reconciliation: sql.ROW_RECONCILIATION,
    queries.raw_column_profile: sql.RAW_COLUMN_PROFILE,
    queries.conflicting_keys: sql.CONFLICTING_KEYS,
    queries.unmatched_references: sql.UNMATCHED_REFERENCES,
    queries.unpublished_orders: sql.UNPUBLISHED_ORDERS,
    queries.daily_order_volumes: sql.DAILY_ORDER_VOLUMES,
    queries.orphaned_items_relink: sql.ORPHANED_ITEMS_RELINK,
    queries.order_total_mismatches: sql.ORDER_TOTAL_MISMATCHES,
    queries.cumulative_refund_overruns: sql.CUMULATIVE_REFUND_OVERRUNS,
    queries.date_sequence_violations: sql.DATE_SEQUENCE_VIOLATIONS,
    queries.category_backfill: sql.CATEGORY_BACKFILL,
    queries.rejected_orders_replay: sql.REJECTED_ORDERS_REPLAY,
    queries.customer_identity_clusters: sql.CUSTOMER_IDENTITY_CLUSTERS,
    queries.order_file_drift: sql.ORDER_FILE_DRIFT,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_matches_sql(comparisons, query):
    comparisons[query].result()
