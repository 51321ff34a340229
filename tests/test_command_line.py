"""Test running queries and streaming jobs on CSV exports from the CLI."""

from datetime import datetime
from pathlib import Path

import pytest

from ordermill import catalog
from ordermill.__main__ import main
from ordermill.plans import sql
from ordermill.plans.feeds import ORDERS, message_schema
from ordermill.plans.outputs import CATEGORY_SHARES
from ordermill.streaming.jobs import JOBS
from tests.support import (
    SAMPLE_FEEDS,
    assert_matches_sql,
    write_feeds,
    order,
    rows_of,
    write_export,
)

# One Parquet output per stream, with its expected row count after all input is processed.
STREAM_OUTPUTS = {
    "orders": ("cleaned/orders", 2),
    "lines": ("enriched_orders", 2),
    "category_shares": ("state/category_revenue/even", 2),
    "rolling_orders": ("summaries/daily_order_counts", 2),
    "refund_alerts": ("alerts/refunds", 1),
    "status_totals": ("summaries/status_totals", 1),
    "reject_rates": ("summaries/reject_rates", 12),
    "late_messages": ("messages/late", 1),
}


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def inbox(spark, tmp_path) -> Path:
    input_dir = tmp_path / "inbox"
    for name, records in SAMPLE_FEEDS.items():
        write_export(input_dir / f"{name}.csv" / "first.csv", records)
    messages = [
        (1, datetime(2026, 1, 9), *order("O1")),
        (2, datetime(2026, 1, 2), *order("O2")),
    ]
    updates_df = spark.createDataFrame(messages, message_schema(ORDERS))
    updates_df.write.parquet(str(input_dir / "order_updates.parquet"))
    return input_dir


def test_list_prints_all_queries_and_streams(capsys):
    assert main(["list"]) == 0
    output_lines = capsys.readouterr().out.splitlines()
    assert len(output_lines) == len(catalog.QUERIES) + len(JOBS)
    assert any(line.endswith("[reporting_day 2025-12-31]") for line in output_lines)


def test_query_writes_result_and_output_tables(spark, awkward_tables, out):
    assert (
        main(["query", "rejected_returns", "--tables", awkward_tables, "--output", out])
        == 0
    )
    result_df = spark.read.parquet(f"{out}/results/rejected_returns")
    assert_matches_sql(result_df, awkward_tables, sql.REJECTED_RETURNS)
    assert Path(out, "rejected", "returns", "_SUCCESS").exists()


def test_loaded_exports_can_be_queried_with_parameters(spark, tmp_path, out):
    tables_dir = str(tmp_path / "tables")
    assert (
        main(["load", "--input", write_feeds(tmp_path / "in"), "--tables", tables_dir])
        == 0
    )
    command = ["query", "customer_rfm_scores", "--tables", tables_dir, "--output", out]
    assert main([*command, "--set", "reporting_day", "2024-01-31"]) == 0
    scores_df = spark.read.parquet(f"{out}/results/customer_rfm_scores")
    assert rows_of(scores_df, "customer_id", "recency_days", "net_spend") == [
        ("C1", 26, 90.0)
    ]


@pytest.mark.parametrize(
    "setting", [("cutoff", "2024-01-31"), ("reporting_day", "soon")]
)
def test_invalid_parameter_exits_with_usage_error(out, setting):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "query",
                "customer_rfm_scores",
                "--tables",
                out,
                "--output",
                out,
                "--set",
                *setting,
            ]
        )


@pytest.mark.parametrize("name", JOBS)
def test_stream_processes_all_available_input(spark, inbox, out, name):
    assert main(["stream", name, "--input", str(inbox), "--output", out]) == 0
    output_subdir, expected_count = STREAM_OUTPUTS[name]
    assert spark.read.parquet(f"{out}/{output_subdir}").count() == expected_count


def test_restarted_stream_processes_only_new_records(spark, inbox, out):
    command = ["stream", "category_shares", "--input", str(inbox), "--output", out]
    assert main(command) == 0
    duplicate_and_new_records = ["L1,O1,P1,2,50.0,Toys", "L4,O1,P3,1,7,toys"]
    write_export(inbox / "order_items.csv" / "second.csv", duplicate_and_new_records)
    assert main(command) == 0
    revenue = rows_of(CATEGORY_SHARES.read(spark, out), "category", "category_revenue")
    assert revenue == [("toys", 107.0), ("unknown", 50.0)]
