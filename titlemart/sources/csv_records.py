"""Reassemble CSV records from lines so that files with quoted line breaks can be read in parallel.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file can't tell whether it is inside
a quoted field. The parity of the preceding quote count determines that, so this module reads the file as plain text,
which is splittable, and reassembles records that span multiple lines. Field parsing is left to Spark's CSV parser.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    repeat,
    replace,
    row_number,
    sort_array,
    struct,
    when,
)

from titlemart.functions import csv_text
from titlemart.operators.tabular import with_column_once

MAX_RECORD_BYTES = 16 * 2**20

_INPUT_SPLIT_KEY = ["file", "split"]
_ERROR_PREVIEW_CHARS = 200


def read_records(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return (file, place, is_header, text) for each non-empty record. ``place`` sorts in file order.

    Records from the same input split stay in one partition, in order. LF and CRLF both end a record. The job fails
    on a stray or unclosed quote, or on a multiline record larger than ``max_record_bytes``.
    """
    records = _assemble_records(_read_lines(spark, path), max_record_bytes)
    has_trailing_cr = col("text").endswith("\r")
    text = when(has_trailing_cr, left("text", length("text") - 1)).otherwise(
        col("text")
    )
    return records.withColumn("text", text).where("text <> ''")


def raise_csv_error(message: str) -> Column:
    """Return an expression that fails the job with ``message``, the row's ``file`` and a preview of its ``text``."""
    preview = left("text", lit(_ERROR_PREVIEW_CHARS))
    return raise_error(concat(lit(f"{message} in "), "file", lit(": "), preview))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines, track their quote state and validate their quoting.

    ``toggles`` is 1 for a line with an odd number of quotes. ``n_before`` counts such lines earlier in the file.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
        ((octet_length("value") - octet_length(replace("value", lit('"')))) % 2).alias(
            "toggles"
        ),
    )
    split_counts = lines.groupBy(*_INPUT_SPLIT_KEY).agg(F.sum("toggles").alias("n"))
    prefix_sums = split_counts.select(
        *_INPUT_SPLIT_KEY,
        (F.sum("n").over(Window.partitionBy("file").orderBy("split")) - col("n")).alias(
            "n_in_earlier_splits"
        ),
        F.sum("n").over(Window.partitionBy("file")).alias("n_in_file"),
    )
    split_window = Window.partitionBy(*_INPUT_SPLIT_KEY).orderBy("line")
    indexed = lines.join(prefix_sums, _INPUT_SPLIT_KEY).withColumns(
        {
            "n_before": col("n_in_earlier_splits")
            + F.sum("toggles").over(split_window)
            - col("toggles"),
            "is_header": (col("split") == 0) & (row_number().over(split_window) == 1),
            "place": struct(*_INPUT_SPLIT_KEY, "line"),
        }
    )

    # Validate before grouping lines: after a stray quote, the rest of the file would look like one record.
    opening, closing = (
        repeat(lit('"'), expr(f"({count}) % 2"))
        for count in ("n_before", "n_before + toggles")
    )
    has_unclosed_quote = expr(
        "toggles = 1 AND n_before % 2 = 0 AND n_before + 1 = n_in_file"
    )
    is_valid = (
        csv_text.has_valid_quoting(concat(opening, "text", closing, lit("\n")))
        & ~has_unclosed_quote
    )
    return with_column_once(
        indexed,
        "text",
        when(is_valid, col("text")).otherwise(raise_csv_error("Bad quoting")),
    )


def _assemble_records(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Group lines into records. A multiline record runs from one line with an odd quote count through the next."""
    is_single_line = expr("toggles = 0 AND n_before % 2 = 0")
    parts = lines.where(~is_single_line).withColumn("record", expr("n_before DIV 2"))
    size_ok = (
        F.sum(octet_length("text") + 1).over(Window.partitionBy("file", "record"))
        <= max_record_bytes
    )
    checked = parts.withColumn(
        "text",
        when(size_ok, col("text")).otherwise(raise_csv_error("An overlong record")),
    )
    sorted_lines = sort_array(collect_list(struct("split", "line", "text")))
    multiline_records = checked.groupBy("file", "record").agg(
        F.min("place").alias("place"),
        F.max("is_header").alias("is_header"),
        array_join(sorted_lines["text"], "\n").alias("text"),
    )
    columns = ["file", "place", "is_header", "text"]
    records = (
        lines.where(is_single_line)
        .select(*columns)
        .unionByName(multiline_records.select(*columns))
    )
    return records.repartition("file", "place.split").sortWithinPartitions("place")
