"""Validate supplier CSV files, parse them regardless of column layout, and diff them against the export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat_ws,
    count,
    expr,
    get,
    isnotnull,
    lit,
    nullif,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from titlemart.functions import csv_text
from titlemart.functions.parsing import null_if_missing
from titlemart.operators.joins import lookup_join
from titlemart.operators.ordering import latest_per_key
from titlemart.operators.sizing import repartition_if_small
from titlemart.operators.tabular import require, with_column_once
from titlemart.schema import CATALOG_COLUMNS
from titlemart.sources.scratch import materialize
from titlemart.sources.store import Snapshot, Store

RECORDS_TABLE = "delivered_records"
REJECTED_TABLE = "rejected_files"

# Sort key that orders deliveries from earliest to latest.
DELIVERY_ORDER = ("delivered_at", "file_id")


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's validation ``status`` and, for accepted files, the total and short record counts."""
    with_records = files.withColumn("records", csv_text.records("content"))
    with_widths = with_records.withColumn(
        "widths", transform("records", lambda record: size(csv_text.fields(record)))
    )
    header = transform(csv_text.fields(get("records", 0)), csv_text.unquote)
    matched_columns = sort_array(
        F.filter(header, lambda name: name.isin(*CATALOG_COLUMNS))
    )
    status = (
        when(~csv_text.has_valid_quoting("content"), "bad_quoting")
        .when(size("records") == 0, "empty")
        .when(matched_columns != lit(sorted(CATALOG_COLUMNS)), "bad_header")
        .when(array_max("widths") > get("widths", 0), "long_record")
        .otherwise("accepted")
    )
    return with_column_once(with_widths, "status", status).selectExpr(
        *files.columns,
        "status",
        "bigint(IF(status = 'accepted', size(widths) - 1, NULL)) AS n_records",
        "bigint(IF(status = 'accepted', size(filter(widths, width -> width < widths[0])), NULL)) AS n_short_records",
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that fail validation, unchanged, with the rejection ``reason``."""
    return (
        validate_files(files)
        .where("status <> 'accepted'")
        .select(*files.columns, col("status").alias("reason"))
    )


def read_records(
    accepted_files: DataFrame, keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Parse files into the ``keep`` columns, ``record_no`` and the 16 catalog fields. Missing markers become null."""
    with_records = accepted_files.withColumn("records", csv_text.records("content"))
    with_header = with_records.withColumn(
        "header", transform(csv_text.fields(get("records", 0)), csv_text.unquote)
    )
    positions = array(
        *(array_position("header", name) for name in CATALOG_COLUMNS)
    ).cast("array<int>")
    with_positions = with_header.select(*keep, "records", positions.alias("places"))
    records = with_positions.select(
        *keep, "places", posexplode_outer("records").alias("record_no", "record")
    )
    with_fields = with_column_once(
        records.where("record_no > 0"), "fields", csv_text.fields("record")
    )
    reordered = with_fields.withColumn(
        "fields", expr("transform(places, place -> get(fields, place - 1))")
    )
    parsed = with_column_once(
        reordered, "fields", transform("fields", csv_text.unquote)
    ).selectExpr(
        *keep,
        "bigint(record_no) AS record_no",
        *(f"fields[{i}] AS {name}" for i, name in enumerate(CATALOG_COLUMNS)),
    )
    return parsed.withColumns({name: null_if_missing(name) for name in CATALOG_COLUMNS})


def ingest_files(files: DataFrame, location: str) -> Snapshot:
    """Publish the records parsed from valid files, and the rejected files in full with their rejection reason."""
    files = repartition_if_small(files)
    draft = Store(files.sparkSession, location).draft()
    rejected = draft.replace(REJECTED_TABLE, rejected_files(files))
    draft.write(
        RECORDS_TABLE,
        read_records(files.join(rejected.select("file_id"), "file_id", "left_anti")),
    )
    return draft.publish()


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status and record counts. For duplicate content, ``copy_of`` is the earliest file's id."""
    hashed = validate_files(repartition_if_small(files)).withColumn(
        "digest", sha2("content", 256)
    )
    validated = materialize(hashed.drop("content"))
    first_deliveries = validated.groupBy("digest").agg(
        F.min(struct(*DELIVERY_ORDER)).alias("first"), count("*").alias("n")
    )
    duplicates = first_deliveries.where("n > 1").select(
        "digest", col("first.file_id").alias("first_id")
    )
    copy_of = nullif(col("first_id"), col("file_id")).alias("copy_of")
    return lookup_join(validated, duplicates, ["digest"]).select(
        "file_id", "status", "n_records", "n_short_records", copy_of
    )


def diff_against_export(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Classify each id's latest delivered record as new, same or changed from the export, listing changed columns."""
    accepted = (
        validate_files(repartition_if_small(files))
        .where("status = 'accepted'")
        .select(*files.columns)
    )
    records = require(read_records(accepted, DELIVERY_ORDER), "imdb_id")
    latest_delivered = materialize(
        latest_per_key(records, ["imdb_id"], [*DELIVERY_ORDER, "record_no"])
    )

    # Delivered ids are never missing markers, so the raw export can be filtered by id before any other processing.
    matched = lookup_join(
        raw.select("record_id", *CATALOG_COLUMNS),
        latest_delivered.select("imdb_id"),
        ["imdb_id"],
        "left_semi",
    )
    value_columns = sorted(set(CATALOG_COLUMNS) - {"imdb_id"})
    latest_exported = latest_per_key(matched, ["imdb_id"], ["record_id"]).select(
        "imdb_id",
        struct(*(null_if_missing(name).alias(name) for name in value_columns)).alias(
            "exported"
        ),
    )
    changed_columns = concat_ws(
        ",",
        *(
            expr(f"IF({name} <=> exported.{name}, NULL, '{name}')")
            for name in value_columns
        ),
    )
    joined = latest_delivered.join(latest_exported, "imdb_id", "left")
    return joined.withColumn(
        "differing", when(isnotnull("exported"), changed_columns)
    ).selectExpr(
        "imdb_id",
        "file_id",
        "CASE WHEN differing IS NULL THEN 'new' WHEN differing = '' THEN 'same' ELSE 'changed' END AS status",
        "nullif(differing, '') AS changed_columns",
    )
