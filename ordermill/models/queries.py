"""Entry points that train a model on a directory of raw tables and return its scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.models.abuse import compute_abuse_scores
from ordermill.models.churn import predict_churn
from ordermill.models.forecast import forecast_revenue
from ordermill.models.recommendations import recommend
from ordermill.models.return_risk import predict_returns
from ordermill.models.segments import segment_customers
from ordermill.plans.shop import Shop
from ordermill.plans.summaries import category_revenue
from ordermill.sources.workspace import materialize


def return_risk_model(
    spark: SparkSession, tables_dir: str, first_scored_day: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict each new order's return probability with a model trained on earlier orders."""
    return predict_returns(Shop.from_tables(spark, tables_dir), first_scored_day)


def customer_churn_model(
    spark: SparkSession, tables_dir: str, cutoff: date = date(2025, 6, 30)
) -> DataFrame:
    """Predict each customer's probability of placing no order in the six months after the cutoff."""
    return predict_churn(Shop.from_tables(spark, tables_dir), cutoff)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster customers into five segments by order frequency, spend and return rate."""
    return segment_customers(Shop.from_tables(spark, tables_dir))


def product_recommendations(
    spark: SparkSession, tables_dir: str, before: date = date(2025, 7, 1)
) -> DataFrame:
    """Recommend ten products per customer that they had not purchased before the given date."""
    return recommend(Shop.from_tables(spark, tables_dir), before)


def category_revenue_forecast(
    spark: SparkSession,
    tables_dir: str,
    first_month: date = date(2023, 1, 1),
    last_month: date = date(2025, 9, 1),
) -> DataFrame:
    """Return forecast and actual revenue per category for the three months after ``last_month``."""
    revenue = materialize(category_revenue(Shop.from_tables(spark, tables_dir).lines))
    return forecast_revenue(revenue, first_month, last_month)


def refund_abuse_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each customer for anomalous returns and refunds, and report the main signal."""
    return compute_abuse_scores(Shop.from_tables(spark, tables_dir))
