"""Star schema: order line facts with surrogate keys to customer, product and date dimensions."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import is_blank
from ordermill.incremental.history import HISTORY
from ordermill.operators.frames import create_small_df, union_all
from ordermill.operators.gate import Gate, Rule
from ordermill.operators.joins import find_hot_keys, skew_join
from ordermill.operators.split_window import SplitWindow
from ordermill.operators.versions import join_as_of_midnight
from ordermill.plans.enrichment import attach_orders
from ordermill.plans.feeds import ORDER_ITEMS, ORDERS
from ordermill.plans.outputs import MonthlyOutput, ParquetOutput
from ordermill.plans.shop import Shop
from ordermill.session import run_concurrently
from ordermill.sources.workspace import materialize, scratch_folder

UNKNOWN_KEY = 0
# Dimension tables by surrogate key column. Each has an unknown member row with only the key set.
DIMENSIONS = {
    "customer_key": ParquetOutput(
        "customers", "star/customers", f"customer_key bigint, {HISTORY.schema}"
    ),
    "product_key": ParquetOutput(
        "products", "star/products", "product_key bigint, product_id string"
    ),
    "date_key": ParquetOutput(
        "dates",
        "star/dates",
        "date_key int, day date, year int, month int, weekday int",
    ),
}
FACTS = MonthlyOutput(
    "sales",
    "star/sales",
    "order_id string, item_id string, date_key int, customer_key bigint, product_key bigint, "
    "category string, quantity int, line_item_amount double, order_year int, order_month int",
)


def load_star_schema(
    shop: Shop, customer_history: DataFrame, output_dir: str
) -> DataFrame:
    """Write the dimensions and one fact row per published order line, and return the fact table.

    Each fact references the customer version valid at the start of the order date, or the current
    version if that date is null. Raises ``GateError`` if a foreign key in the written facts does
    not match exactly one dimension row.
    """
    spark = customer_history.sparkSession
    with scratch_folder(spark, "star") as scratch:

        def write_dimension(
            key: str, dimension: DataFrame, *order_by: str
        ) -> DataFrame:
            if order_by:
                materialized = materialize(dimension, scratch)
                dimension = SplitWindow([], order_by).row_number(
                    materialized, key, scratch
                )
            unknown_member = create_small_df(spark, [(UNKNOWN_KEY,)], f"{key} int")
            return DIMENSIONS[key].publish(
                union_all([unknown_member, dimension]), output_dir
            )

        orders = materialize(shop.published_orders, scratch)
        product_ids = (
            shop.valid_text(ORDER_ITEMS)
            .filter(~is_blank("product_id"))
            .select("product_id")
        )
        customer_dim, product_dim, date_dim = run_concurrently(
            spark,
            [
                partial(
                    write_dimension,
                    "customer_key",
                    customer_history,
                    "customer_id",
                    "version_no",
                ),
                partial(
                    write_dimension, "product_key", product_ids.distinct(), "product_id"
                ),
                partial(write_dimension, "date_key", _build_date_dimension(orders)),
            ],
        )
        keyed_orders = _with_customer_keys(shop, orders, customer_dim)
        lines = attach_orders(
            shop.order_items, keyed_orders, shop.hot_keys(ORDER_ITEMS)
        )
        hot_product_ids = find_hot_keys(shop.raw(ORDER_ITEMS), "product_id")
        facts = skew_join(
            lines, product_dim, "product_id", "left", hot_product_ids, "item_id"
        )
        facts = facts.withColumn("date_key", _date_key("order_date"))
        fact_table = FACTS.publish(
            facts.fillna(UNKNOWN_KEY, list(DIMENSIONS)), output_dir
        )
    key_checks = zip(DIMENSIONS, (customer_dim, product_dim, date_dim))
    run_concurrently(
        spark, [partial(check_keys, fact_table, *check) for check in key_checks]
    )
    return fact_table


def check_keys(facts: DataFrame, key: str, dimension: DataFrame) -> None:
    """Raise ``GateError`` unless each foreign key in ``facts`` matches exactly one dimension row."""
    match_counts = (
        facts.select(key).distinct().join(dimension.groupBy(key).count(), key, "left")
    )
    Gate((Rule(f"unmatched_{key}", "count IS DISTINCT FROM 1"),)).enforce(match_counts)


def _date_key(date_col: str) -> Column:
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.day(date_col)


def _build_date_dimension(orders: DataFrame) -> DataFrame:
    dates = orders.select(F.col("order_date").alias("day")).dropna().distinct()
    date_parts = {
        "year": F.year("day"),
        "month": F.month("day"),
        "weekday": F.weekday("day") + 1,
    }
    return dates.withColumns({"date_key": _date_key("day"), **date_parts})


def _with_customer_keys(
    shop: Shop, orders: DataFrame, customer_dim: DataFrame
) -> DataFrame:
    # Default null order dates to the maximum date so they match the current customer version.
    max_date = F.date_from_unix_date(F.lit(2**31 - 1))
    dated_orders = orders.withColumn("day", F.coalesce("order_date", max_date))
    join_keys = ["customer_id", "day"]
    customer_keys = join_as_of_midnight(
        dated_orders.select(*join_keys).distinct(),
        customer_dim,
        *join_keys,
        ["customer_key"],
    )
    return skew_join(
        dated_orders,
        customer_keys,
        join_keys,
        "left",
        shop.hot_keys(ORDERS),
        "order_id",
    ).drop("day")
