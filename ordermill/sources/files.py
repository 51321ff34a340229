"""Read directories of CSV files while tracking the source file of each record."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import find_hot_keys, skew_join
from ordermill.operators.validation import Feed, with_row_ids
from ordermill.sources.csv import read_text

LINES_PER_PART = 2_000_000

# The CSV reader skips lines that contain only spaces and control characters.
_HAS_CONTENT = r"[^\x00-\x20]"


@dataclass(frozen=True)
class DeliveredFiles:
    """CSV files in a directory, each identified by its full path."""

    spark: SparkSession
    folder: str

    def names(self) -> DataFrame:
        """Return one ``file_name`` per non-empty file, without reading file contents."""
        files_df = self.spark.read.load(
            self.folder, "binaryFile", recursiveFileLookup=True
        )
        return files_df.select(F.col("_metadata.file_path").alias("file_name"))

    def records(self, feed: Feed) -> DataFrame:
        """Return all records as string columns, with ``file_name`` and a source row ID."""
        raw_df = read_text(self.spark, self.folder, feed)
        return with_row_ids(
            raw_df.select(F.col("_metadata.file_path").alias("file_name"), "*")
        )


@dataclass(frozen=True)
class RestoredFiles(DeliveredFiles):
    """Files written by ``restore_files``, each identified by its name in the archive."""

    archive: DataFrame

    def names(self) -> DataFrame:
        return self.archive.select("file_name").distinct()

    def records(self, feed: Feed) -> DataFrame:
        records_df = super().records(feed)
        digest = F.substring(
            F.split_part("file_name", F.lit("/file="), F.lit(-1)), 1, 64
        )
        keyed_df = records_df.withColumn("digest", digest).drop("file_name")
        names_df = self.names().withColumn("digest", _name_digest())
        hot_keys = find_hot_keys(
            self.archive.withColumn("digest", _name_digest()), "digest"
        )
        return skew_join(keyed_df, names_df, "digest", hot=hot_keys).select(
            *records_df.columns
        )


def restore_files(
    archive: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> RestoredFiles:
    """Rebuild files from (file_name, line_no, line_text) rows and append them to a directory.

    Large files are split into parts and written in parallel, with the header repeated in each part.
    Paths use a hash of the file name, because archived names can contain arbitrary characters.
    """
    lines_df = archive.withColumn("part", F.floor(F.col("line_no") / lines_per_part))
    first_lines_df = (
        lines_df.filter(F.col("line_text").rlike(_HAS_CONTENT))
        .groupBy("file_name", "part")
        .agg(F.min_by("line_text", "line_no").alias("line_text"))
    )
    preceding_parts_window = (
        Window.partitionBy("file_name")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    repeated_headers_df = first_lines_df.withColumn(
        "line_text", F.first("line_text").over(preceding_parts_window)
    ).filter(F.isnotnull("line_text"))
    (
        lines_df.unionByName(repeated_headers_df, allowMissingColumns=True)
        .withColumn("file", F.concat_ws("-", _name_digest(), "part"))
        .repartition("file")
        .sortWithinPartitions("file", F.asc_nulls_first("line_no"))
        .select("file", "line_text")
        .write.mode("append")
        .partitionBy("file")
        .text(folder)
    )
    return RestoredFiles(archive.sparkSession, folder, archive)


def _name_digest() -> Column:
    return F.sha2("file_name", 256)
