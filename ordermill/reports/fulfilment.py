"""Order fulfilment funnel: conversion and duration for payment, dispatch and delivery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.text import normalize_text
from ordermill.operators.frames import union_all
from ordermill.operators.joins import find_hot_keys, skew_join
from ordermill.operators.validation import valid_rows
from ordermill.plans.feeds import ORDERS
from ordermill.sources.workspace import materialize, scratch_folder

STEPS = ("placed", "paid", "dispatched", "delivered")


def funnel(order_messages: DataFrame) -> DataFrame:
    """Compute order counts, conversion and durations per placement date and funnel step.

    An order reaches a step at its first valid message with that status, at or after the previous
    step. Each step uses a join and a min aggregate to avoid collecting all of an order's messages
    in one task.
    """
    valid_messages = valid_rows(order_messages, ORDERS).withColumn(
        "status", normalize_text("status")
    )
    changes = valid_messages.filter(F.col("status").isin(*STEPS)).select(
        "order_id", "changed_at", "status"
    )
    with scratch_folder(changes.sparkSession, "funnel") as scratch:
        changes = materialize(changes.distinct(), scratch, "status")
        hot_keys = find_hot_keys(changes, "order_id")
        min_changed_at = F.min("changed_at")
        placed_events, *later_steps = (
            changes.filter(F.col("status") == status) for status in STEPS
        )
        placed_orders = placed_events.groupBy("order_id").agg(
            min_changed_at.alias("reached_at"),
            min_changed_at.cast("date").alias("placed_date"),
        )
        orders_by_step = [materialize(placed_orders, scratch)]
        for step_events in later_steps:
            step_orders = (
                skew_join(
                    step_events,
                    orders_by_step[-1],
                    "order_id",
                    hot=hot_keys,
                    deal_by="changed_at",
                )
                .filter("changed_at >= reached_at")
                .groupBy("order_id", "placed_date")
                .agg(
                    min_changed_at.alias("reached_at"),
                    (min_changed_at - F.min("reached_at"))
                    .cast("long")
                    .alias("seconds"),
                )
            )
            orders_by_step.append(materialize(step_orders, scratch))
        numbered_steps = (
            df.withColumn("step_no", F.lit(n))
            for n, df in enumerate(orders_by_step, start=1)
        )
        return materialize(_aggregate_by_day(union_all(numbered_steps)))


def _aggregate_by_day(order_steps: DataFrame) -> DataFrame:
    step_metrics = order_steps.groupBy("placed_date", "step_no").agg(
        F.count("*").alias("order_count"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    all_steps = F.explode(F.sequence(F.lit(1), F.lit(len(STEPS)))).alias("step_no")
    date_step_grid = (
        step_metrics.select("placed_date").distinct().select("placed_date", all_steps)
    )
    order_count = F.zeroifnull("order_count")
    return date_step_grid.join(step_metrics, date_step_grid.columns, "left").select(
        *date_step_grid.columns,
        F.element_at(F.lit(list(STEPS)), F.col("step_no")).alias("step_name"),
        order_count.alias("order_count"),
        (
            order_count / F.max(order_count).over(Window.partitionBy("placed_date"))
        ).alias("conversion"),
        "mean_seconds",
        "max_seconds",
    )
