"""Test streaming side outputs and idempotent replay of micro-batches that fail after writing."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from ordermill import Shop
from ordermill.operators.validation import REASON
from ordermill.plans.feeds import (
    ORDERS,
    message_schema,
)
from ordermill.sources.csv import read_text_stream
from ordermill.sources.workspace import materialize
from ordermill.streaming import sql
from ordermill.streaming.intake import OrderIntake
from ordermill.streaming.runner import backfill, run_available_now, start
from ordermill.streaming.summaries import StreamingStatusTotals
from tests.support import order, rows_of


@pytest.fixture(scope="module")
def stored_orders(spark, awkward_tables):
    return materialize(Shop.from_tables(spark, awkward_tables).orders_with_customers)


@pytest.fixture
def feed_with_a_crash(spark, tmp_path):
    """Run a job on two batches per source, failing before the second commit and then restarting."""

    def run_with_failure(stream, *sources) -> None:
        original_handle = stream.handle

        def handle_then_fail(batch_df, batch_id: int) -> None:
            original_handle(batch_df, batch_id)
            raise ConnectionError("made-up loss of the application")

        def stage_batch(batch_idx: int):
            for source_idx, batches in enumerate(sources):
                input_dir = str(tmp_path / f"inbox-{source_idx}")
                batches[batch_idx].write.parquet(input_dir, mode="append")
                yield spark.readStream.schema(batches[batch_idx].schema).parquet(
                    input_dir
                )

        run_available_now(spark, stream.job(*stage_batch(0)))
        input_streams = list(stage_batch(1))
        stream.handle = handle_then_fail
        with pytest.raises(StreamingQueryException, match="made-up loss"):
            run_available_now(spark, stream.job(*input_streams))
        stream.handle = original_handle
        run_available_now(spark, stream.job(*input_streams))

    return run_with_failure


def test_status_totals_reflect_only_latest_order_version(spark, tmp_path):
    def make_batch(day: int, totals: dict[str, str]):
        messages = [
            (10 * day + i, datetime(2026, 1, day), *order(order_id, total=total))
            for i, (order_id, total) in enumerate(totals.items())
        ]
        return spark.createDataFrame(messages, message_schema(ORDERS))

    initial_df = make_batch(
        2, {"O1": "NaN", "O2": "-Infinity", "O3": "1e300", "O4": "8", "O5": "0.05"}
    )
    corrections_df = make_batch(3, {"O1": "1", "O2": "2", "O3": "3", "O4": "4"})
    stale_df = make_batch(1, {"O1": "NaN", "O5": "500"})
    totals = StreamingStatusTotals(spark, str(tmp_path))
    backfill(spark, totals.job, [initial_df, corrections_df, stale_df])
    assert rows_of(totals.read()) == [("paid", 5, 10.05)]


def test_running_job_ingests_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    intake = OrderIntake(spark, str(tmp_path / "out"))
    job = intake.job(read_text_stream(spark, str(input_dir), ORDERS))
    queries = start(spark, job, processingTime="0 seconds")

    def ingest_file(name: str, *records: str) -> list[tuple]:
        (tmp_path / name).write_text("\n".join(["header", *records]))
        (tmp_path / name).rename(input_dir / name)
        for query in queries:
            query.processAllAvailable()
        return rows_of(intake.orders.read(), "order_id", "total_amount")

    try:
        assert ingest_file("first.csv", "O1,C1,,paid,10", "O2,C1") == [("O1", 10.0)]
        stored_rows = ingest_file(
            "second.csv", "O1,C1,,paid,10.0", "O1,C1,,paid,11", "O2,C1"
        )
        assert stored_rows == [("O1", 10.0), ("O1", 11.0)]
    finally:
        for query in queries:
            query.stop()
    assert (
        rows_of(intake.quarantine.read(), "order_id", REASON)
        == [("O2", "missing_total_amount")] * 2
    )
