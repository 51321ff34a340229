"""Forecast monthly category revenue with a multiplicative level, trend and seasonality model."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import is_finite
from ordermill.plans.enrichment import MONTH_COLUMNS

# Prior weight of the shop-wide seasonal index, in years of category history.
SHOP_SEASON_YEARS = 0.25
# Fraction of last year's log growth that is expected to continue.
TREND_DAMPING = 0.5
# Cap on growth in either direction. Larger changes suggest a launch or a data entry error.
MAX_YEARLY_GROWTH = 2.0


def forecast_revenue(
    revenue: DataFrame, first_month: date, last_month: date, months_ahead: int = 3
) -> DataFrame:
    """Return forecasts and actuals for the months after ``last_month`` from ``category_revenue`` rows.

    The level is the mean of the last twelve months. A month's seasonal index is its ratio to that
    year's level, shrunk towards the shop-wide index so that new categories also get one.
    """
    grid = _with_training_revenue(
        _build_monthly_grid(revenue, first_month, last_month, months_ahead)
    )
    with_levels = grid.select(
        "*",
        F.floor(-F.col("step") / 12).alias("years_back"),
        F.month("month_start").alias("season"),
    ).withColumn(
        "level", F.avg("known").over(Window.partitionBy("category", "years_back"))
    )
    shop_seasonality = with_levels.groupBy("season").agg(
        F.coalesce(F.try_divide(F.sum("known"), F.sum("level")), F.lit(1.0)).alias(
            "shop_season"
        )
    )

    def get_level(years_back: int) -> Column:
        year_level = F.when(F.col("years_back") == years_back, F.col("level"))
        return F.max(year_level).over(Window.partitionBy("category"))

    growth = F.coalesce(F.try_divide(get_level(0), get_level(1)), F.lit(1.0))
    clipped_growth = F.greatest(
        F.lit(1 / MAX_YEARLY_GROWTH), F.least(growth, F.lit(MAX_YEARLY_GROWTH))
    )
    trend = clipped_growth ** (TREND_DAMPING * -F.col("years_back"))
    ratio = F.try_divide("known", "level")
    season_window = Window.partitionBy("category", "season")
    seasonal_index = (
        F.zeroifnull(F.sum(ratio).over(season_window))
        + SHOP_SEASON_YEARS * F.col("shop_season")
    ) / (F.count(ratio).over(season_window) + SHOP_SEASON_YEARS)
    return (
        with_levels.join(shop_seasonality, "season")
        .withColumn(
            "forecast_revenue", F.round(get_level(0) * trend * seasonal_index, 2)
        )
        .filter("step > 0")
        .select("category", "month_start", "actual_revenue", "forecast_revenue")
    )


def _with_training_revenue(grid: DataFrame) -> DataFrame:
    """Add outlier-capped training revenue as ``known``, which is null for forecast months.

    One mistyped price can dominate a category's month and be mistaken for seasonality. A category's
    share of monthly shop revenue is therefore capped at its highest share in the adjacent months.
    """
    is_historical = F.col("step") <= 0
    sales = grid.withColumn(
        "sold", F.when(is_historical, F.greatest("actual_revenue", F.lit(0.0)))
    )
    monthly_totals = sales.groupBy("step").agg(F.sum("sold").alias("shop_sold"))
    share = F.try_divide("sold", "shop_sold")
    window = Window.partitionBy("category").orderBy("step")
    cap = F.greatest(F.lag(share).over(window), F.lead(share).over(window)) * F.col(
        "shop_sold"
    )
    training_revenue = F.when(is_historical, F.least("sold", cap))
    return sales.join(monthly_totals, "step").withColumn("known", training_revenue)


def _build_monthly_grid(
    revenue: DataFrame, first_month: date, last_month: date, months_ahead: int
) -> DataFrame:
    """Build a gap-free monthly series for each category, starting at its first sale.

    ``step`` is the month offset from ``last_month``. Missing, null or non-finite revenue becomes 0.
    """
    month = F.make_date(*MONTH_COLUMNS, F.lit(1))
    step = F.months_between(month, F.lit(last_month)).cast("int")
    finite_revenue = F.when(is_finite("category_revenue"), F.col("category_revenue"))
    return (
        revenue.filter((month >= first_month) & (step <= months_ahead))
        .groupBy("category")
        .agg(
            F.min(step).alias("first_step"),
            F.map_from_entries(F.collect_list(F.struct(step, finite_revenue))).alias(
                "figures"
            ),
        )
        .filter("first_step <= 0")
        .withColumn("step", F.explode(F.sequence("first_step", F.lit(months_ahead))))
        .select(
            "category",
            "step",
            F.add_months(F.lit(last_month), F.col("step")).alias("month_start"),
            F.zeroifnull(F.try_element_at("figures", "step")).alias("actual_revenue"),
        )
    )
