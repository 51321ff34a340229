"""Refresh published outputs incrementally, recomputing only what the changes affect.

Each refresh first upserts its messages into a versioned table of accumulated changes. Messages can
therefore be batched arbitrarily, arrive out of order, or be delivered more than once.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import sum_cents
from ordermill.incremental.messages import with_changes
from ordermill.incremental.upsert import MergedTable
from ordermill.operators.frames import create_empty_df
from ordermill.operators.joins import having_match, without_match
from ordermill.operators.validation import Feed
from ordermill.plans.enrichment import MONTH_COLUMNS
from ordermill.plans.feeds import CUSTOMERS, ORDERS
from ordermill.plans.outputs import LINE_TABLE, RANKINGS, Output, ParquetOutput
from ordermill.plans.shop import Shop
from ordermill.plans.summaries import lifetime_rankings
from ordermill.session import run_concurrently
from ordermill.sources.partitioned import Partition
from ordermill.sources.workspace import materialize, scratch_folder

_NET_COLUMNS = ("order_id", "customer_id", "net_amount")
ORDER_NET_AMOUNTS = ParquetOutput(
    "order_nets",
    "state/order_nets",
    "order_id string, customer_id string, net_amount double",
)


def refresh_line_table(
    shop: Shop, order_messages: DataFrame, output_dir: str
) -> set[Partition]:
    """Rebuild the lines of the orders in ``order_messages`` and return the rewritten partitions."""
    table = LINE_TABLE.table(order_messages.sparkSession, output_dir)
    changes = _merge_latest_changes(
        order_messages, ORDERS, _state_dir(output_dir, LINE_TABLE)
    )
    with scratch_folder(table.spark, "refresh") as scratch_dir:
        changed_orders = materialize(
            having_match(changes, order_messages, "order_id"), scratch_dir
        )
        lines = materialize(
            _restrict_to_changed_orders(shop, changed_orders).lines, scratch_dir
        )
        return table.replace_keys("order_id", changed_orders, lines)


def summarize_lines_by_month(lines: DataFrame) -> DataFrame:
    """Return the line count, distinct order count and revenue for each month."""
    return lines.groupBy(*MONTH_COLUMNS).agg(
        F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        sum_cents("line_item_amount").alias("revenue"),
    )


def store_rankings(shop: Shop, output_dir: str) -> None:
    """Write the spend rankings and the per-order net amounts needed to refresh them.

    This is a full load, so change state from earlier refreshes is cleared.
    """
    net_amounts = ORDER_NET_AMOUNTS.publish(
        shop.published_orders.select(*_NET_COLUMNS), output_dir
    )
    RANKINGS.write(
        lifetime_rankings(shop.replacing(published_orders=net_amounts)), output_dir
    )
    for feed in (ORDERS, CUSTOMERS):
        changes = MergedTable(
            net_amounts.sparkSession, feed, _state_dir(output_dir, RANKINGS)
        )
        if changes.table.exists():
            changes.load(create_empty_df(net_amounts.sparkSession, feed.cleaned_schema))


def refresh_rankings(
    shop: Shop, order_messages: DataFrame, customer_messages: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the stored rankings and return each customer's old and new rank.

    ``shop`` must be the snapshot passed to ``store_rankings``. Only orders changed since then are
    repriced, and only their lines are validated.
    """
    spark = order_messages.sparkSession
    state_dir = _state_dir(output_dir, RANKINGS)
    changed_orders, profile_changes = run_concurrently(
        spark,
        [
            partial(_merge_latest_changes, order_messages, ORDERS, state_dir),
            partial(_merge_latest_changes, customer_messages, CUSTOMERS, state_dir),
        ],
    )
    repriced_orders = _restrict_to_changed_orders(
        shop, changed_orders
    ).published_orders.select(*_NET_COLUMNS)
    unchanged_orders = without_match(
        ORDER_NET_AMOUNTS.read(spark, output_dir), changed_orders, "order_id"
    )
    updated_shop = shop.replacing(
        published_orders=unchanged_orders.unionByName(repriced_orders),
        customers=with_changes(shop.valid(CUSTOMERS), profile_changes, CUSTOMERS),
    )
    old_rankings, new_rankings = run_concurrently(
        spark,
        [
            lambda: materialize(RANKINGS.read(spark, output_dir)),
            lambda: lifetime_rankings(updated_shop),
        ],
    )
    published_rankings = RANKINGS.publish(new_rankings, output_dir)
    return _select_ranking_columns(old_rankings, "old").join(
        _select_ranking_columns(published_rankings, "new"), "customer_id", "full"
    )


def _state_dir(output_dir: str, output: Output) -> str:
    return f"{output_dir}/state/{output.name}"


def _merge_latest_changes(messages: DataFrame, feed: Feed, state_dir: str) -> DataFrame:
    """Upsert messages into the state table and return the latest valid message for each key."""
    state_table = MergedTable(messages.sparkSession, feed, state_dir)
    state_table.apply(messages)
    return state_table.read()


def _restrict_to_changed_orders(shop: Shop, changed_orders: DataFrame) -> Shop:
    return shop.replacing(
        orders=changed_orders, order_items=shop.items_of(changed_orders)
    )


def _select_ranking_columns(rankings: DataFrame, prefix: str) -> DataFrame:
    return rankings.select(
        "customer_id", "country", "lifetime_net_spend", "country_rank"
    ).toDF("customer_id", f"{prefix}_country", f"{prefix}_spend", f"{prefix}_rank")
