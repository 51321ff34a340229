"""The shop's four source tables, with readers for their CSV exports and Parquet copies."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.text import UNKNOWN
from ordermill.operators.validation import DATE, NUMBER, QUANTITY, Feed, Field
from ordermill.sources.csv import read_text

ORDERS = Feed(
    "orders",
    (
        Field("order_id", required=True),
        Field("customer_id", required=True),
        Field("order_date", DATE),
        Field("status"),
        Field("total_amount", NUMBER, required=True),
        Field("discount_pct", NUMBER, default=0.0),
    ),
    flags=(("is_negative_amount", "total_amount < 0"),),
)

ORDER_ITEMS = Feed(
    "order_items",
    (
        Field("item_id", required=True),
        Field("order_id", required=True),
        Field("product_id"),
        Field("quantity", QUANTITY),
        Field("unit_price", NUMBER),
        Field("category", folded=True, default=UNKNOWN),
    ),
)

CUSTOMERS = Feed(
    "customers",
    (
        Field("customer_id", required=True),
        Field("signup_date", DATE),
        Field("country"),
        Field("customer_tier", folded=True),
        Field("email"),
    ),
)

RETURNS = Feed(
    "returns",
    (
        Field("return_id", required=True),
        Field("order_id", required=True),
        Field("return_date", DATE),
        Field("reason"),
        Field("refund_amount", NUMBER),
    ),
)

FEEDS = (ORDERS, ORDER_ITEMS, CUSTOMERS, RETURNS)

# Maps each child feed to the parent feed that its foreign key references.
PARENTS = {ORDER_ITEMS: ORDERS, RETURNS: ORDERS, ORDERS: CUSTOMERS}

# A change message consists of these two columns followed by a full row of its feed.
MESSAGE_HEADER = "update_id bigint, changed_at timestamp_ntz"
MESSAGE_TABLES = {ORDERS: "order_updates", CUSTOMERS: "customer_updates"}


def input_path(input_dir: str, feed: Feed) -> str:
    """Return the path of a feed's export, either a CSV file or a directory of CSV files."""
    return f"{input_dir}/{feed.name}.csv"


def read_delivered(
    spark: SparkSession, input_dir: str, feed: Feed, multiline: bool = False
) -> DataFrame:
    """Read a feed's CSV export with all columns as strings. Raise if the export is missing."""
    return read_text(spark, input_path(input_dir, feed), feed, multiline)


def raw_table_name(feed: Feed) -> str:
    return f"raw_{feed.name}"


def table_path(tables_dir: str, table_name: str) -> str:
    return f"{tables_dir}/{table_name}.parquet"


def message_schema(feed: Feed) -> str:
    return f"{MESSAGE_HEADER}, {feed.text_schema}"


def load_raw_tables(
    spark: SparkSession, input_dir: str, tables_dir: str, multiline: bool = False
) -> None:
    """Write the four CSV exports unchanged to Parquet, so downstream jobs need not reparse them."""
    raw_dfs = {
        feed: read_delivered(spark, input_dir, feed, multiline) for feed in FEEDS
    }
    for feed, df in raw_dfs.items():
        df.write.parquet(table_path(tables_dir, raw_table_name(feed)), mode="overwrite")


def read_raw(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """Read the Parquet copy of a feed's export with all columns as strings."""
    return _read(spark, tables_dir, raw_table_name(feed), feed.text_schema)


def read_raw_tables(spark: SparkSession, tables_dir: str) -> dict[Feed, DataFrame]:
    return {feed: read_raw(spark, tables_dir, feed) for feed in FEEDS}


def read_messages(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """Read the change messages for orders or customers."""
    return _read(spark, tables_dir, MESSAGE_TABLES[feed], message_schema(feed))


def read_order_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the unparsed lines of the archived order files."""
    schema = "file_name string, line_no bigint, line_text string"
    return _read(spark, tables_dir, "order_file_lines", schema)


def _read(
    spark: SparkSession, tables_dir: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, table_name))
