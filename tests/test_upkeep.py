"""Test maintenance of stored outputs: release, compaction, erasure, refresh and crash recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from ordermill.incremental import queries, upkeep
from ordermill.plans import outputs, sql
from ordermill.sources.partitioned import PartitionedTable
from tests.support import (
    SAMPLE_FEEDS,
    assert_same_rows,
    customer,
    get_file_mtimes,
    order,
    rows_of,
    run_sql,
)

# Add a second synthetic customer, who is the only one with an order in March.
TWO_CUSTOMER_FEEDS = {
    "orders": [*SAMPLE_FEEDS["orders"], "O4,C2,2024-03-01,paid,9,"],
    "order_items": [*SAMPLE_FEEDS["order_items"], "L4,O4,P1,1,9,toys"],
    "customers": [
        *SAMPLE_FEEDS["customers"],
        "C2,2021-01-01,Aland,Gold,bo@shop.example",
    ],
}


@pytest.fixture
def stop_during_writes(monkeypatch):
    """Run an action with overwrites patched to fail after deleting the existing rows."""

    def truncate_then_fail(target, df, *args, **kwargs):
        is_partitioned_table = isinstance(target, PartitionedTable)
        df.limit(0).write.parquet(
            target.path if is_partitioned_table else target.path(**kwargs),
            mode="overwrite",
        )
        raise ConnectionError("made-up loss of the application")

    def run_with_failure(action) -> None:
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(PartitionedTable, "write_partitions", truncate_then_fail)
            patch.setattr(outputs.Output, "write", truncate_then_fail)
            action()

    return run_with_failure


@pytest.fixture
def loaded_table(spark, tmp_path):
    """Return a table with six appends to one large month partition and the null partition."""
    table = PartitionedTable(
        spark, str(tmp_path / "table"), "value long, month int", ["month"]
    )
    for batch_idx in range(6):
        columns = f"xxhash64(id, {batch_idx}) AS value", "if(id > 9, 1, NULL) AS month"
        table.append(spark.range(5_000).selectExpr(*columns))
    return table


def test_compaction_targets_file_size_and_skips_compacted_partitions(
    spark, loaded_table
):
    loaded_table.append(spark.sql("SELECT 7L AS value, 2 AS month"))
    rows_before = rows_of(loaded_table.read())
    mtimes_before = get_file_mtimes(f"{loaded_table.path}/month=2")
    assert upkeep.compact(loaded_table, 100_000) == {(1,), (None,)}
    assert rows_of(loaded_table.file_sizes(), "month", "files") == [
        (None, 1),
        (1, 3),
        (2, 1),
    ]
    assert rows_of(loaded_table.read()) == rows_before
    assert get_file_mtimes(f"{loaded_table.path}/month=2") == mtimes_before
    assert upkeep.compact(loaded_table, 100_000) == set()


def test_interrupted_compaction_recovers_without_data_loss(
    loaded_table, stop_during_writes
):
    rows_before = rows_of(loaded_table.read())
    stop_during_writes(lambda: upkeep.compact(loaded_table))
    upkeep.compact(loaded_table)
    assert rows_of(loaded_table.read()) == rows_before


def test_line_table_compaction_preserves_all_rows(spark, tables):
    months = queries.line_table_compaction(spark, tables).collect()
    expected_sql = f"""{sql.SHOP_CTES} SELECT order_year, order_month, count(*), count(DISTINCT order_id),
        {sql.rounded("sum(line_item_amount)")} FROM lines GROUP BY 1, 2"""
    assert_same_rows([month[:5] for month in months], run_sql(tables, expected_sql))
    assert all(month.files_before >= month.files_after == 1 for month in months)
