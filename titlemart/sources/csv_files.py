"""Read and write CSV files with a header and RFC 4180 quoting.

By default, Spark escapes with backslashes, trims whitespace on write and splits records at quoted line breaks.
The readers and writer in this module preserve field values exactly.
"""

from collections.abc import Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from titlemart.functions.parsing import MISSING_MARKERS, null_if_missing
from titlemart.functions.periods import timestamp_to_utc_ntz
from titlemart.operators.tabular import with_column_once
from titlemart.sources.csv_records import read_records, raise_csv_error
from titlemart.sources.scratch import materialize, scratch_path
from titlemart.sources.store import Store, is_table_folder

# Table name under which CSV files are published in a store.
CSV_TABLE = "csv"

# Optional column added by ``read_text_csv`` that holds each record's position in the input.
POSITION_COLUMN = "_place"

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
}

# Limit output file size, because a multiline CSV file is not splittable and is read by a single task.
_RECORDS_PER_FILE = 500_000


class MalformedCsvError(ValueError):
    """Raised when CSV files can't be parsed without losing or corrupting records."""


def write_csv_files(rows: DataFrame, folder: str) -> None:
    """Write part files into a new folder. Nulls and empty strings both become empty fields."""
    rows.write.options(
        **_CSV_OPTIONS,
        header=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(folder)


def write_csv(rows: DataFrame, location: str) -> str:
    """Publish the rows as CSV at ``location``, replacing any previous version, and return the output folder."""
    draft = Store(rows.sparkSession, location).draft()
    draft.write(CSV_TABLE, rows, write_csv_files)
    return draft.publish().folders(CSV_TABLE)[0]


def resolve_csv_path(spark: SparkSession, location: str) -> str:
    """Return the folder that ``write_csv`` last published at ``location``, or the path or glob unchanged if none."""
    snapshot = Store(spark, location).snapshot()
    return snapshot.folders(CSV_TABLE)[0] if CSV_TABLE in snapshot else location


def read_text_csv(
    spark: SparkSession, location: str, multiline: bool = True, with_place: bool = False
) -> DataFrame:
    """Read every column as an unmodified string, taking column names from the header.

    ``with_place`` adds ``POSITION_COLUMN``, which sorts in file order.

    The same parsing rules apply to files of any size. LF and CRLF both end a record, empty lines are skipped and
    missing trailing fields are null. ``MalformedCsvError`` is raised for a stray or unclosed quote, an oversized
    record, a value beyond the last column, or mismatched headers across files.

    Multiline parsing costs two shuffles and a materialized copy. Pass ``multiline=False`` if no field contains a line
    break: each line is then one record, and only the headers are validated.
    """
    path = resolve_csv_path(spark, location)
    lines_df = spark.read.csv(path, **_CSV_OPTIONS, header=True, enforceSchema=False)
    if multiline:
        df = _materialize_and_validate(
            _parse_text_fields(read_records(spark, path), lines_df.columns)
        )
    else:
        line_id = monotonically_increasing_id().alias("line")
        df = lines_df.withColumn(
            POSITION_COLUMN,
            struct("_metadata.file_path", "_metadata.file_block_start", line_id),
        )
    return df if with_place else df.drop(POSITION_COLUMN)


def read_raw(
    spark: SparkSession,
    location: str,
    markers: Sequence[str] = MISSING_MARKERS,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV with ``read_text_csv`` and replace missing-value markers with nulls."""
    df = read_text_csv(spark, location, multiline)
    return df.select(
        [null_if_missing(name, markers).alias(name) for name in df.columns]
    )


def read_typed(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV with the given schema, or infer one. A header or value that doesn't match the schema fails the job.

    Output from ``write_csv`` consists of small, well-formed files, so it is loaded directly. Any other CSV is first
    parsed with ``read_text_csv`` and rewritten with ``write_csv``.
    """
    path = resolve_csv_path(spark, location)
    if not is_table_folder(path):
        path = write_csv(read_text_csv(spark, path), scratch_path(spark, "csv"))
    reader = spark.read.options(
        **_CSV_OPTIONS, header=True, enforceSchema=False, multiLine=True, lineSep="\n"
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None, mode="FAILFAST")


def _parse_text_fields(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    fields = [f"field_{index}" for index in range(len(columns))]
    schema_ddl = ", ".join(f"{name} string" for name in [*fields, "surplus"])
    parsed_df = with_column_once(
        records,
        "parsed",
        from_csv("text", schema_ddl, {**_CSV_OPTIONS, "lineSep": "\n"}),
    )
    values = [col(f"parsed.{name}") for name in fields]
    is_data = (
        when(
            col("is_header") & (array(*values) != lit(list(columns))),
            raise_csv_error("The header differs"),
        )
        .when(isnotnull("parsed.surplus"), raise_csv_error("Too many fields"))
        .otherwise(~col("is_header"))
    )
    return (
        parsed_df.where(is_data)
        .select(*values, "place")
        .toDF(*columns, POSITION_COLUMN)
    )


def _materialize_and_validate(df: DataFrame) -> DataFrame:
    """Materialize the rows so that malformed input raises ``MalformedCsvError`` before downstream jobs start."""
    try:
        return materialize(df)
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise MalformedCsvError(error.getMessageParameters()["errorMessage"]) from None


def read_deliveries(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Recursively read small CSV files as whole text, one row per file, since their schemas may differ.

    A redelivered file has the same name in a different subfolder. ``file_id`` is a hash of the file's path, and
    ``delivered_at`` is its modification time.
    """
    return reader.text(
        folder, wholetext=True, pathGlobFilter="*.csv", recursiveFileLookup=True
    ).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_name").alias("file_name"),
        timestamp_to_utc_ntz("_metadata.file_modification_time").alias("delivered_at"),
        col("value").alias("content"),
    )
