"""Shared helpers for reading, keying and looking up documents.

Ids may be null or duplicated. A document is keyed by its id and a hash of its text, so rows that
share only an id stay distinct, and rows that match on both get the same result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DOC_KEY = "doc"
DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
# This many 64-bit hashes make a broadcast table of about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def doc_key() -> Column:
    """Return the document key used in intermediate tables. It is never null and sorts by id."""
    return (
        F.struct(doc_id(), F.xxhash64("text").alias("text_hash"))
        .cast(DOC_KEY_TYPE)
        .alias(DOC_KEY)
    )


def unique_column_name(df: DataFrame, name: str = "_key") -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join results keyed by ``doc`` to the documents, replacing any columns of the same name."""
    key = unique_column_name(docs)
    keyed_results = results.withColumnRenamed(DOC_KEY, key)
    return (
        docs.drop(*keyed_results.columns)
        .withColumn(key, doc_key())
        .join(keyed_results, key, how)
        .drop(key)
    )


def join_results_deduplicated(
    docs: DataFrame, results: DataFrame, name: Column | None = None
) -> DataFrame:
    """Deduplicate the documents by join key, then inner join them to the results.

    Among duplicates, the row whose non-text columns sort first as a string is kept. ``name``
    overrides the default join key expression and must match the results' ``doc`` column.
    """
    key = unique_column_name(docs)
    row_number_col = unique_column_name(docs, "_turn")
    keyed_results = results.withColumnRenamed(DOC_KEY, key)
    keyed_docs = docs.drop(*keyed_results.columns).withColumn(
        key, doc_key() if name is None else name
    )
    tiebreaker = F.struct("*").dropFields("text").cast("string")
    numbered = keyed_docs.withColumn(
        row_number_col, F.row_number().over(Window.partitionBy(key).orderBy(tiebreaker))
    )
    return (
        numbered.filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
        .join(keyed_results, key)
        .drop(key)
    )


def prefilter_by_keys(df: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Drop rows that cannot match ``lookup_keys``, using a broadcast semi join on key hashes.

    Use this ahead of the full join. ``lookup_keys`` should be materialized. If it is too large to
    broadcast, ``df`` is returned unchanged.
    """
    if lookup_keys.count() > MAX_BROADCAST_KEYS:
        return df
    key_hashes = F.broadcast(lookup_keys.select(F.xxhash64(key).alias("wanted")))
    return df.join(key_hashes, F.xxhash64(key) == F.col("wanted"), "left_semi")


def lookup_texts(docs: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return ``doc`` and ``text`` for each distinct ``doc`` in the materialized ``lookup_keys``."""
    texts = prefilter_by_keys(
        docs.select(doc_key(), "text"), lookup_keys, DOC_KEY
    ).dropDuplicates([DOC_KEY])
    return texts.join(lookup_keys, DOC_KEY, "left_semi").select(
        DOC_KEY, sanitized_text()
    )


def resolve_labels(labels: DataFrame, is_good: Column) -> DataFrame:
    """Return one ``good`` label per ``doc_id``. Nulls are ignored; conflicts resolve to false."""
    valid_labels = labels.select(doc_id(), is_good.alias("good")).dropna()
    return valid_labels.groupBy("doc_id").agg(F.bool_and("good").alias("good"))
