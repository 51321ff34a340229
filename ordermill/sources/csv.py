"""Read and write CSV with a header row, comma delimiters, double quotes and backslash escapes.

Schemas are always explicit. Fields are mapped by position regardless of the header: short records
are padded with nulls and extra fields are dropped.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.validation import Feed

# An export with missing line endings parses as one long record. The reader fails above this many
# fields. The limit costs four bytes of memory per field for each open file.
MAX_FIELDS = 1_000_000

CSV_INPUT_OPTIONS = {
    "maxColumns": MAX_FIELDS,
    "header": True,
    "enforceSchema": True,
    "mode": "PERMISSIVE",
    "recursiveFileLookup": True,
}
_CSV_OUTPUT_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_text(
    spark: SparkSession, path: str, feed: Feed, multiline: bool = False
) -> DataFrame:
    """Read a feed's CSV files with all columns as strings, so that invalid values are preserved.

    Set ``multiline`` if quoted fields may contain line breaks and the files use LF line endings.
    Multiline files are not splittable, so large inputs should be delivered as many files.
    """
    line_options = {"multiLine": True, "lineSep": "\n"} if multiline else {}
    return spark.read.options(**CSV_INPUT_OPTIONS, **line_options).csv(
        path, feed.text_schema
    )


def read_text_stream(
    spark: SparkSession, input_dir: str, feed: Feed, **options: str
) -> DataFrame:
    """Stream a directory's CSV files as strings. ``maxBytesPerTrigger`` limits micro-batch size."""
    return spark.readStream.options(**CSV_INPUT_OPTIONS, **options).csv(
        input_dir, feed.text_schema
    )


def read_typed(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a feed with its typed schema and no validation. Unparseable numbers become null."""
    return spark.read.options(**CSV_INPUT_OPTIONS).csv(path, feed.typed_schema)


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Overwrite a CSV directory. Whitespace is preserved, since it is often why a row is invalid.

    The overwrite is not atomic: Spark clears the directory first, so a failed write leaves neither
    the old data nor the new.
    """
    writer = df.write.options(**_CSV_OUTPUT_OPTIONS, compression=compression)
    writer.csv(
        path, "overwrite", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def read_output_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of ``write_csv`` losslessly, including line breaks and empty strings."""
    # Spark reads a quoted empty field as null unless nullValue is set to a different string.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(**_CSV_OUTPUT_OPTIONS, recursiveFileLookup=True)
    return reader.csv(path, schema, multiLine=True, nullValue=null_sentinel)
