"""Finance reports: year-over-year revenue bridge and refund reserve."""

from datetime import date
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import month_index, month_start
from ordermill.functions.money import is_finite, sum_cents, round_to_cents
from ordermill.functions.text import is_blank
from ordermill.operators.frames import union_all
from ordermill.plans.shop import Shop
from ordermill.sources.workspace import materialize


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year change in monthly revenue into five effects.

    A product sold in both periods has a volume effect (at the prior-year price) and a price effect.
    A product sold in only one is new or lost. Lines without a product id, and products with a
    non-positive quantity, count as other. Only months with sales in both years are compared.
    """
    product = F.when(~is_blank("product_id"), F.col("product_id")).alias("product")
    totals = F.struct(
        F.sum("quantity").alias("q"), sum_cents("line_item_amount").alias("r")
    )
    sales = (
        lines.filter(F.isnotnull("order_date") & is_finite("line_item_amount"))
        .groupBy(month_start("order_date").alias("month"), "category", product)
        .agg(totals.alias("sold"))
    )
    stack_expr = "stack(2, month, NULL, sold, add_months(month, 12), sold, NULL)"
    products = (
        sales.selectExpr(
            "category", "product", f"{stack_expr} AS (month_start, before, after)"
        )
        .groupBy("month_start", "category", "product")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
    )
    q0, q1, r0, r1 = map(F.col, ("before.q", "after.q", "before.r", "after.r"))
    status = (
        F.when(F.isnull("product"), "other")
        .when(r0.isNull(), "new")
        .when(r1.isNull(), "lost")
        .when((q0 > 0) & (q1 > 0), "comparable")
        .otherwise("other")
    )
    effects = {
        "price_effect": F.when(status == "comparable", r1 - q1 * r0 / q0),
        "volume_effect": F.when(status == "comparable", (q1 - q0) * r0 / q0),
        "new_effect": F.when(status == "new", r1),
        "lost_effect": F.when(status == "lost", -r0),
        "other_effect": F.when(status == "other", F.zeroifnull(r1) - F.zeroifnull(r0)),
    }
    bridges = materialize(
        products.groupBy("month_start", "category").agg(
            sum_cents(r0).alias("revenue_before"),
            sum_cents(r1).alias("revenue_after"),
            *(
                F.round(F.zeroifnull(F.sum(expr)), 6).alias(name)
                for name, expr in effects.items()
            ),
        )
    )
    revenue_cols = "revenue_before", "revenue_after"
    counts = bridges.groupBy("month_start").agg(
        F.least(*map(F.count, revenue_cols)).alias("fewest")
    )
    comparable = bridges.join(counts.filter("fewest > 0"), "month_start", "left_semi")
    return comparable.withColumns({name: F.zeroifnull(name) for name in revenue_cols})


def refund_reserve(shop: Shop, as_of_date: date, maturity_months: int) -> DataFrame:
    """Compute refunds to date and a chain-ladder reserve per country and order month.

    Months younger than ``maturity_months`` are projected using age-to-age development factors
    pooled from the country's older months. Data after ``as_of_date`` is ignored.
    """
    in_date_range = F.col("return_date").between(F.col("order_date"), as_of_date)
    refunds = shop.published_returns.filter(in_date_range & is_finite("refund_amount"))
    orders = shop.published_orders.filter(F.col("order_date") <= as_of_date)
    lag = month_index("return_date") - month_index("order_date")

    def sum_refunds(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("refund_amount"))))

    monthly_refunds = (
        shop.with_profile(union_all([orders, refunds]), "order_id", "return_id")
        .groupBy("country", month_start("order_date").alias("month_start"))
        .agg(
            round_to_cents(sum_refunds(lag >= 0)).alias("refunds_to_date"),
            F.array(*(sum_refunds(lag <= k) for k in range(maturity_months + 1))).alias(
                "through"
            ),
        )
    )
    age = month_index(F.lit(as_of_date)) - month_index("month_start")

    def get_development_factor(k: int) -> Column:
        sums = (F.sum(F.when(age >= k, F.col("through")[i])) for i in (k - 1, k))
        before, after = (
            round_to_cents(agg.over(Window.partitionBy("country"))) for agg in sums
        )
        return F.when((before > 0) & (after > 0) & (age < k), after / before).otherwise(
            1.0
        )

    factor = prod(
        map(get_development_factor, range(1, maturity_months + 1)), start=F.lit(1.0)
    )
    return monthly_refunds.select(
        "country",
        "month_start",
        age.alias("age_months"),
        "refunds_to_date",
        factor.alias("growth_factor"),
    ).withColumn("reserve", F.col("refunds_to_date") * (F.col("growth_factor") - 1))
