"""Spark pipelines that turn raw e-commerce exports into validated tables, reports and models."""

from ordermill.operators.validation import Feed, Field
from ordermill.plans.shop import Shop
from ordermill.session import build_session

__all__ = ["Feed", "Field", "Shop", "build_session"]
