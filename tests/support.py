"""Helpers to write small tables, run SQL on them and compare rows."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.validation import ROW_ID
from ordermill.plans.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS


def _string_fields(feed) -> list[tuple]:
    return [(name, pa.string()) for name in feed.columns]


_CDC_FIELDS = [("update_id", pa.int64()), ("changed_at", pa.timestamp("us"))]
TABLE_SCHEMAS = {
    "raw_orders": _string_fields(ORDERS),
    "raw_order_items": _string_fields(ORDER_ITEMS),
    "raw_customers": _string_fields(CUSTOMERS),
    "raw_returns": _string_fields(RETURNS),
    "order_updates": _CDC_FIELDS + _string_fields(ORDERS),
    "customer_updates": _CDC_FIELDS + _string_fields(CUSTOMERS),
    "order_file_lines": [
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ],
}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
PLAIN_EVENT_LOG_CONFIG = {
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}


# Factories for synthetic raw rows (emails are fake too). Defaults cover fields a test doesn't need.
def order(
    order_id, customer_id="C1", *, day="2024-01-01", total="100", discount=None
) -> tuple:
    return order_id, customer_id, day, "paid", total, discount


def item(order_id, category="toys", quantity="1", price="100") -> tuple:
    return f"line of {order_id}", order_id, "P1", quantity, price, category


def customer(customer_id, country="Aland", tier="gold") -> tuple:
    return customer_id, "2020-01-01", country, tier, f"{customer_id}@shop.example"


def refund(order_id, amount) -> tuple:
    return f"return of {order_id}", order_id, "2024-03-01", "broken", amount


# Synthetic CSV records for each feed (the email is fake too).
SAMPLE_FEEDS = {
    "orders": [
        "O1,C1,2024-01-05,paid,100,10",
        "O2,C1,06/02/2024,paid,50,",
        "O3,C1,never,paid,5,",
    ],
    "order_items": ["L1,O1,P1,2,50,Toys", "L2,O2,P2,1,50,", "L3,O3,P1,1,5,toys"],
    "customers": ["C1,2020-01-01,Aland,Gold,ada@shop.example"],
    "returns": ["R1,O1,2024-01-20,broken,95"],
}


def write_export(path: Path, records: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(["any header will do", *records]))


def write_feeds(folder: Path, **changed: list[str]) -> str:
    """Write the four sample CSV feeds, overriding the records of those in ``changed``."""
    for name, records in (SAMPLE_FEEDS | changed).items():
        write_export(folder / f"{name}.csv", records)
    return str(folder)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all seven input tables as Parquet, leaving unspecified tables empty."""
    folder.mkdir(exist_ok=True)
    for name, fields in TABLE_SCHEMAS.items():
        schema = pa.schema(fields)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of each file under ``folder``, for detecting rewrites."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(tables_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def run_sql(tables_dir: str, statement: str) -> list[tuple]:
    with connect_duckdb(tables_dir) as connection:
        return connection.sql(statement).fetchall()


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    selected_df = frame.select(*columns) if columns else frame
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match as multisets, allowing floating-point error far below a cent."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(frame: DataFrame, tables_dir: str, statement: str) -> None:
    """Assert that schema and rows match DuckDB. Source row IDs need only be non-null and unique."""
    rows = frame.collect()
    if ROW_ID in frame.columns:
        assert len({row[ROW_ID] for row in rows} - {None}) == len(rows)
    actual_schema = [(name, dtype) for name, dtype in frame.dtypes if name != ROW_ID]
    with connect_duckdb(tables_dir) as connection:
        result = connection.sql(statement)
        dtypes = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        expected_schema = list(zip(result.columns, dtypes))
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
        assert_same_rows(
            ([row[name] for name, _ in actual_schema] for row in rows),
            result.fetchall(),
        )


def get_final_plan(frame: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@dataclass
class StageMetrics:
    """Input and shuffle write row counts per stage, shuffle reads per task, and byte totals."""

    read: Counter = field(default_factory=Counter)
    shuffled: Counter = field(default_factory=Counter)
    fetched: dict[int, list[int]] = field(default_factory=dict)
    shuffled_bytes: int = 0
    written_bytes: int = 0

    def largest_task_share(self, min_rows: int) -> float:
        """Return the largest per-task shuffle read share among stages of at least ``min_rows``."""
        return max(
            max(counts) / sum(counts)
            for counts in self.fetched.values()
            if sum(counts) >= min_rows
        )


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[StageMetrics]:
    """Yield stage metrics for a block, populated on exit from an event log stored in ``folder``."""
    folder.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    log_uri = jvm.java.net.URI(folder.as_uri())
    attempt_id = jvm.scala.Option.empty()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        attempt_id,
        log_uri,
        SparkConf().setAll(PLAIN_EVENT_LOG_CONFIG.items())._jconf,
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield (metrics := StageMetrics())
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            stage_id = event["Stage ID"]
            shuffle_read = task_metrics["Shuffle Read Metrics"]
            metrics.read[stage_id] += task_metrics["Input Metrics"]["Records Read"]
            metrics.shuffled[stage_id] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics.written_bytes += task_metrics["Output Metrics"]["Bytes Written"]
            metrics.fetched.setdefault(stage_id, []).append(
                shuffle_read["Total Records Read"]
            )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list[tuple]:
    def value_sort_key(value) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 6))
        return (0,) if value is None else (1, value)

    return [value_sort_key(value) for value in row]
