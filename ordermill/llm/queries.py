"""Corpus jobs that read a directory of ``documents``, ``labels`` and ``embeddings`` tables.

Each job uses the operators' default parameters and reports on every row. Where an operator returns
texts or token ids, the report contains a digest of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.batches import limit_arrow_batch_size
from ordermill.llm.curriculum import (
    compute_document_sizes,
    plan_curriculum,
    assign_schedules_round_robin,
)
from ordermill.llm.documents import DOC_KEY, doc_id
from ordermill.llm.embedding_dedup import find_embedding_groups
from ordermill.llm.importance import resample_by_labels
from ordermill.llm.licenses import scan_licenses
from ordermill.llm.line_dedup import mark_duplicate_lines
from ordermill.llm.near_dedup import find_near_duplicate_groups
from ordermill.llm.packing import SEQUENCE_LENGTH, pack_pieces
from ordermill.llm.quality_rules import apply_quality_rules, learn_quality_rules
from ordermill.llm.substring_dedup import remove_repeated_passages
from ordermill.llm.token_files import read_token_files, write_token_files
from ordermill.llm.tokens import Encoder, tokenize_into_pieces
from ordermill.sources.workspace import create_temp_dir

PIECE_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a Parquet table and limit the session's Arrow batch size to handle large rows."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fuzzy_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    marked = mark_duplicate_lines(read_table(spark, tables_dir, "documents"))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return marked.select(doc_id(), "n_lines", n_removed, "removed_lines", "text")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's license notices, with their positions and any modified wording."""
    scanned = scan_licenses(read_table(spark, tables_dir, "documents"))
    return scanned.select(
        "doc_id",
        F.size("findings").cast("long").alias("n_notices"),
        F.nullif(F.array_join("licenses", " AND "), F.lit("")).alias("license"),
        "findings",
    )


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the placement of each document piece in the packed training sequences."""
    texts = read_table(spark, tables_dir, "documents").select(doc_id(), "text")
    pieces = tokenize_into_pieces(texts, Encoder(spark), SEQUENCE_LENGTH)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    ).select(*PIECE_COLUMNS)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the base and learned rules."""
    docs = read_table(spark, tables_dir, "documents")
    rules = learn_quality_rules(docs, read_table(spark, tables_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = apply_quality_rules(docs, rules)
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def curriculum_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's sampled word count and its positions in the training order."""
    doc_sizes = compute_document_sizes(read_table(spark, tables_dir, "documents"))
    plan = plan_curriculum(doc_sizes, assign_schedules_round_robin(doc_sizes))
    report = plan.select(
        f"{DOC_KEY}.doc_id", "size", "source_size", "target", "taken", "positions"
    )
    return report.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words in passages repeated from earlier documents, and hash the rest."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    n_removed = F.expr(
        "aggregate(spans, 0L, (words, span) -> words + span.end - span.start)"
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s\s+|[\t-\r]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", n_removed.alias("n_removed"), digest)


def arrow_token_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and report on each document."""
    tokens_dir = f"{output_dir or create_temp_dir(spark, 'output')}/tokens"
    write_token_files(
        read_table(spark, tables_dir, "documents"), tokens_dir, Encoder(spark)
    )
    tokenized_docs = read_token_files(spark, tokens_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def minhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether it is the canonical document."""
    groups = find_near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(
        f"{DOC_KEY}.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        F.col("keeper.doc_id").eqNullSafe(F.col(f"{DOC_KEY}.doc_id")).alias("kept"),
    )


def embedding_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each vector's neighbour count, its group and whether it is the canonical vector."""
    return find_embedding_groups(read_table(spark, tables_dir, "embeddings"))


def importance_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight documents by similarity to those labelled high quality and report which are sampled."""
    docs, labels = (
        read_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    sampled = resample_by_labels(docs, labels)
    return sampled.select(
        f"{DOC_KEY}.doc_id", "log_weight", "gumbel_key", "rank", "kept"
    )
