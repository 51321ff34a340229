"""Test results and shuffle counts when writing, refreshing and compacting large line item tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ordermill import Shop
from ordermill.incremental import upkeep
from ordermill.incremental import queries as incremental
from ordermill.incremental import sql as incremental_sql
from ordermill.plans import sql
from ordermill.plans.outputs import LINE_TABLE
from ordermill.reports.queries import daily_revenue_for_period
from ordermill.sources import partitioned
from ordermill.sources.workspace import materialize
from tests.support import (
    assert_matches_sql,
    measured,
    rows_of,
    settings,
    write_tables,
)

ORDERS = [
    f"O{n},C{n % 200},2024-0{1 + n % 3}-0{1 + n % 7},paid,50,0" for n in range(1_000)
]
ITEMS = [f"L{n},O{n // 5},P1,1,5,toys" for n in range(5_000)]
CUSTOMERS = [f"C{n},2020-01-01,Aland,gold,made-up-{n}@shop.example" for n in range(200)]
FEEDS = {"orders": ORDERS, "order_items": ITEMS, "customers": CUSTOMERS}


@pytest.fixture(autouse=True)
def every_table_is_large(spark, as_on_a_cluster):
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        yield


@pytest.fixture(scope="module")
def even_tables(tmp_path_factory) -> str:
    rows_by_table = {
        f"raw_{name}": [tuple(row.split(",")) for row in FEEDS[name]] for name in FEEDS
    }
    return write_tables(tmp_path_factory.mktemp("even"), **rows_by_table)


@pytest.fixture
def measure(spark, tmp_path):
    return measured(spark, tmp_path / "events")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def count_large_shuffles(metrics) -> int:
    return sum(row_count > len(ITEMS) / 2 for row_count in metrics.shuffled.values())


def test_table_write_shuffles_line_items_once(spark, even_tables, measure, out):
    table = LINE_TABLE.table(spark, out)
    with measure as metrics:
        table.write(Shop.from_tables(spark, even_tables).lines)
    assert table.read().count() == len(ITEMS)
    assert rows_of(table.file_sizes(), "files") == [(1,)] * 3
    assert count_large_shuffles(metrics) == 1


@pytest.mark.parametrize(
    "gathered", [128, 2], ids=["all months gathered", "most months shuffled"]
)
def test_staged_write_matches_sql(spark, awkward_tables, monkeypatch, out, gathered):
    monkeypatch.setattr(partitioned, "MAX_GATHERED", gathered)
    lines_df = LINE_TABLE.publish(Shop.from_tables(spark, awkward_tables).lines, out)
    assert_matches_sql(lines_df, awkward_tables, sql.ENRICHED_ORDERS)


@pytest.mark.parametrize(("rows_per_task", "tasks"), [(1_000, 1), (100, 3)])
def test_coalesced_table_partitions_have_dedicated_tasks(spark, rows_per_task, tasks):
    df = spark.range(900, numPartitions=6).selectExpr(
        "id", "int(nullif(id % 3, 0)) AS part"
    )
    coalesced_df = partitioned.gathered(
        materialize(df, None, "part"), ["part"], rows_per_task
    )
    partition_counts = (
        coalesced_df.groupBy(F.spark_partition_id(), "part").count().collect()
    )
    assert (
        len({row[0] for row in partition_counts}) == len(partition_counts) == 3 * tasks
    )
    assert sum(row[2] for row in partition_counts) == 900


def test_staged_write_removes_stale_partitions(spark, even_tables, measure, out):
    table = LINE_TABLE.table(spark, out)
    lines_df = Shop.from_tables(spark, even_tables).lines
    table.write(lines_df)
    with measure as metrics:
        table.write(lines_df.filter("order_month > 1"))
    assert table.partitions_of(table.read()) == {(2024, 2), (2024, 3)}
    assert count_large_shuffles(metrics) == 1
    table.write(lines_df.filter("order_month > 3"))
    assert table.read().isEmpty() and LINE_TABLE.is_complete(spark, out)


def test_order_upsert_shuffles_only_keys_of_unchanged_rows(
    spark, even_tables, measure, out
):
    table = LINE_TABLE.table(spark, out)
    table.write(Shop.from_tables(spark, even_tables).lines)
    updates_df = materialize(table.read().filter("item_id IN ('L0', 'L5', 'L10')"))
    table.replace_keys("order_id", updates_df, updates_df)
    with measure as metrics:
        table.replace_keys("order_id", updates_df, updates_df)
    assert table.read().count() == len(ITEMS) - 12
    assert rows_of(table.file_sizes(), "files") == [(2,)] * 3
    # The one large shuffle contains only IDs and month partition columns.
    assert count_large_shuffles(metrics) == 1


def test_large_table_refresh_matches_sql(spark, awkward_tables):
    result_df = incremental.enriched_orders_refresh(spark, awkward_tables)
    assert_matches_sql(
        result_df, awkward_tables, incremental_sql.ENRICHED_ORDERS_REFRESH
    )


def test_compaction_does_not_shuffle_line_items(spark, even_tables, measure, out):
    table = LINE_TABLE.table(spark, out)
    lines_df = Shop.from_tables(spark, even_tables).lines
    table.write(lines_df)
    table.append(lines_df)
    original_rows = rows_of(table.read())
    with measure as metrics:
        upkeep.compact(table)
    assert rows_of(table.read()) == original_rows
    assert rows_of(table.file_sizes(), "files") == [(1,)] * 3
    assert count_large_shuffles(metrics) == 0


def test_daily_revenue_shuffles_line_items_once(spark, even_tables, measure, out):
    with measure as metrics:
        revenue_df = daily_revenue_for_period(
            spark, even_tables, out, date(2024, 1, 1), date(2024, 3, 7)
        )
        assert sum(row.line_count for row in revenue_df.collect()) == len(ITEMS)
    assert count_large_shuffles(metrics) == 1
