"""Streaming jobs over catalog records, change events and delivered files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from titlemart.operators.keyed_table import DELETED, KeyedTable
from titlemart.operators.ordering import latest_per_key, filter_newer_than
from titlemart.operators.tabular import summarize, with_column_once
from titlemart.plans.changes import CHANGE_ORDER, MISSING_ID_TABLE, has_id, is_delete
from titlemart.plans.cleaning import clean_titles, cleaned
from titlemart.plans.deliveries import (
    DELIVERY_ORDER,
    REJECTED_TABLE,
    read_records,
    rejected_files,
)
from titlemart.plans.star import TIME, TYPE, StagedStarSchema
from titlemart.sources.scratch import materialize
from titlemart.sources.store import Draft
from titlemart.streaming.feeds import deduplicate_stream
from titlemart.streaming.sink import StreamJob

ADDITIONS_TABLE = "quarterly_additions"
CURRENT_TITLES = KeyedTable("current_titles", ["imdb_id"])
DELIVERED_STAGING = KeyedTable("delivered_staging", ["file_name"])

_ACCEPTED_TABLE = "accepted_deliveries"


def quarterly_additions(raw: DataFrame) -> StreamJob:
    """Maintain the quarterly additions report from raw records. Streaming state is one count per report row."""
    staging = with_column_once(
        raw.select(cleaned("type").alias("type"), "added_at"),
        "added_at",
        cleaned("added_at"),
    )
    report = summarize(
        StagedStarSchema(staging).titles(TIME, TYPE), ["year", "quarter", "type_name"]
    )
    return StreamJob(
        report,
        lambda draft, batch_df: draft.write(ADDITIONS_TABLE, batch_df),
        "complete",
    )


def current_titles(changes: DataFrame, horizon: str | None = None) -> StreamJob:
    """Maintain the latest version of each changed title, and quarantine changes with no ID.

    Streaming state holds each title's latest change, including deletes, so a late, older change only affects the count.
    """
    payload_columns = [name for name in changes.columns if name not in CHANGE_ORDER]
    # Each change with no ID forms its own group, so it reaches the sink once, in the same micro-batch as the rest.
    latest_changes = (
        deduplicate_stream(changes, "change_id", horizon)
        .groupBy("imdb_id", when(~has_id(), col("change_id")).alias("unidentified"))
        .agg(
            F.max(struct(*CHANGE_ORDER, *payload_columns)).alias("latest"),
            count("*").alias("n_changes"),
        )
        .select("latest.*", "n_changes")
    )

    def store_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        draft.append(
            MISSING_ID_TABLE, batch_df.where(~has_id()).select(*changes.columns)
        )
        valid_changes = batch_df.where(has_id()).withColumn(DELETED, is_delete())
        CURRENT_TITLES.merge(
            draft,
            clean_titles(
                valid_changes, keep=["change_id", "changed_at", "n_changes", DELETED]
            ),
        )

    return StreamJob(latest_changes, store_batch, "update")


def delivered_staging(files: DataFrame) -> StreamJob:
    """Maintain the cleaned records of the latest valid delivery per file name, and quarantine invalid files."""
    return StreamJob(files, _merge_deliveries)


def _merge_deliveries(draft: Draft, files: DataFrame) -> None:
    rejected = draft.append(REJECTED_TABLE, rejected_files(files))
    valid_files = files.select("file_name", *DELIVERY_ORDER).join(
        rejected.select("file_id"), "file_id", "left_anti"
    )
    latest_files = latest_per_key(valid_files, ["file_name"], DELIVERY_ORDER)
    if _ACCEPTED_TABLE in draft:
        latest_files = filter_newer_than(
            latest_files, draft.read(_ACCEPTED_TABLE), "file_name", DELIVERY_ORDER
        )
    accepted = draft.append(_ACCEPTED_TABLE, latest_files)

    parsed = read_records(
        files.join(accepted.select("file_id"), "file_id", "left_semi"),
        keep=["file_name", "file_id"],
    )
    upserts = clean_titles(
        parsed, keep=["file_name", "file_id", "record_no"]
    ).withColumn(DELETED, lit(False))
    # Emit tombstones so that a delivery with no records still replaces the previous one.
    tombstones = accepted.select("file_name", lit(True).alias(DELETED))
    DELIVERED_STAGING.merge(
        draft, upserts.unionByName(tombstones, allowMissingColumns=True)
    )
