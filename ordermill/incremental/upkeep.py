"""In-place table maintenance: small-file compaction and erasure of customer PII on request.

Both jobs are idempotent and safe to interrupt. Rerun an interrupted job before any other writes.
"""

from functools import partial
from itertools import accumulate
from math import ceil, inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import is_blank
from ordermill.operators.joins import find_hot_keys, bloom_semi_join, bloom_anti_join
from ordermill.plans import outputs
from ordermill.session import run_concurrently
from ordermill.sources.journal import Journal
from ordermill.sources.partitioned import Partition, PartitionedTable, gathered
from ordermill.sources.workspace import exists, materialize, scratch_folder

TARGET_FILE_BYTES = 128 * 2**20
ERASED = "erased"
ERASURE_VALUES = {"customer_id": ERASED, "email": ERASED, "signup_date": None}
PII_OUTPUTS = tuple(
    output for output in outputs.OUTPUTS if "customer_id" in output.schema
)


def compact(
    table: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> set[Partition]:
    """Compact and return the partitions with more files than the target file size requires."""

    def repartition_by_file(df: DataFrame) -> DataFrame:
        (max_file_no,) = df.agg(F.max("file_no")).first()
        return df.repartitionById(max_file_no + 1, "file_no")

    def write_compacted(df: DataFrame) -> None:
        table.write_partitions(
            gathered(df, ["file_no"], inf, repartition_by_file), balance=False
        )

    # Partition the journal by output file so that each file's rows are colocated without a shuffle.
    schema = f"{table.schema}, file_no int"
    journal = Journal(
        table.spark, f"{table.path}.compaction", schema, write_compacted, ["file_no"]
    )
    journal.finish()
    target_file_counts = {
        tuple(partition): ceil(size_bytes / target_bytes)
        for *partition, file_count, size_bytes in table.file_sizes().collect()
        if file_count > ceil(size_bytes / target_bytes)
    }
    if target_file_counts:
        # Each partition gets its own range of file numbers, and each number maps to one task.
        partition_keys = F.lit(
            [",".join(map(str, partition)) for partition in target_file_counts]
        )
        partition_key = F.array_join(
            F.array(*table.partition_by).cast("array<string>"), ",", "None"
        )
        first_file_no, target_file_count = (
            F.map_from_arrays(partition_keys, F.lit(values))[partition_key]
            for values in (
                [0, *accumulate(target_file_counts.values())][:-1],
                list(target_file_counts.values()),
            )
        )
        round_robin_index = F.monotonically_increasing_id() + F.spark_partition_id()
        file_no = (first_file_no + round_robin_index % target_file_count).cast("int")
        journal.replace_with(
            table.read(target_file_counts).withColumn("file_no", file_no)
        )
    return set(target_file_counts)


def erase_customers(output_dir: str, customers: DataFrame) -> None:
    """Redact the given customers' ``customer_id``, email and signup date in the stored outputs.

    All rows and amounts are preserved. Only the outputs and line table partitions that contain
    one of the customers are rewritten.
    """
    spark = customers.sparkSession
    with scratch_folder(spark, "erasure") as scratch_dir:
        ids = materialize(
            customers.select(F.col("customer_id").cast("string")).distinct(),
            scratch_dir,
        )
        run_concurrently(
            spark,
            [
                partial(_erase_from_output, output, output_dir, ids)
                for output in PII_OUTPUTS
            ],
        )


def summarize_pii(df: DataFrame) -> DataFrame:
    """Count an output's rows, erased rows, distinct customers and rows that still contain PII."""
    pii_conditions = {
        "email_rows": F.col("email").contains("@"),
        "signup_rows": ~is_blank("signup_date"),
    }
    return df.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("customer_id") == ERASED).alias("erased_rows"),
        F.count_distinct("customer_id").alias("customer_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in pii_conditions.items()
            if "email" in df.columns
        ),
    )


def _erase_from_output(output: outputs.Output, output_dir: str, ids: DataFrame) -> None:
    spark = ids.sparkSession
    table = (
        output.table(spark, output_dir)
        if isinstance(output, outputs.MonthlyOutput)
        else None
    )
    write = (
        table.write_partitions
        if table
        else partial(output.write, output_dir=output_dir)
    )
    journal = Journal(
        spark, f"{output_dir}/state/erasure/{output.name}", output.schema, write
    )
    journal.finish()
    if not exists(spark, output.path(output_dir)):
        return
    df = output.read(spark, output_dir)
    hot_keys = find_hot_keys(df, "customer_id")
    affected_rows = bloom_semi_join(df, ids, "customer_id", hot_keys)
    if affected_rows.isEmpty():
        return
    if table:
        df = table.read(table.partitions_of(affected_rows))
    redacted_columns = {
        name: F.lit(replacement).cast(df.schema[name].dataType)
        for name, replacement in ERASURE_VALUES.items()
        if name in df.columns
    }
    redacted_rows = bloom_semi_join(df, ids, "customer_id", hot_keys).withColumns(
        redacted_columns
    )
    journal.replace_with(
        bloom_anti_join(df, ids, "customer_id", hot_keys).unionByName(redacted_rows)
    )
