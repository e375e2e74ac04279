"""Incremental updates to the stored catalog and its genre summary from the change feed."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, to_date, trunc

from titlemart.operators.joins import lookup_join
from titlemart.operators.keyed_table import KeyedTable
from titlemart.operators.ordering import latest_per_key, filter_newer_than
from titlemart.operators.tabular import explode_distinct, require
from titlemart.plans.cleaning import clean_titles, cleaned
from titlemart.schema import STAGING_COLUMNS
from titlemart.session import run_concurrently
from titlemart.sources.scratch import materialize, scratch_scope
from titlemart.sources.store import Draft, Snapshot, Store

# Sort key for changes to the same title. Greater values are more recent.
CHANGE_ORDER = ("changed_at", "change_id")

MISSING_ID_TABLE = "changes_without_id"

# Each row records its last applied change. Deletes leave a tombstone so that an older change can't restore the row.
_CATALOG = KeyedTable("catalog", ["imdb_id"])


def has_id() -> Column:
    """Return whether a change has an ``imdb_id`` after cleaning."""
    return isnotnull(cleaned("imdb_id"))


def is_delete() -> Column:
    """Return whether a change is a delete. All other change kinds are upserts."""
    return col("change_kind") == "delete"


def _init_catalog(draft: Draft, titles: DataFrame) -> None:
    metadata_defaults = (
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "bigint(NULL) AS change_id",
        "false AS is_deleted",
    )
    draft.start_over()
    _CATALOG.replace(draft, titles.selectExpr("*", *metadata_defaults))


def _latest_changes(changes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    latest = latest_per_key(changes.where(has_id()), [*within, "imdb_id"], CHANGE_ORDER)
    return clean_titles(
        latest.withColumn("is_deleted", is_delete()),
        keep=[*within, *CHANGE_ORDER, "is_deleted"],
    )


def _filter_newer_changes(snapshot: Snapshot, latest: DataFrame) -> DataFrame:
    """Return the changes that are newer than the last change applied to the same title."""
    applied = require(_CATALOG.read_with_superseded(snapshot), "change_id")
    return filter_newer_than(latest, applied, "imdb_id", CHANGE_ORDER).select(
        *applied.columns
    )


def _upsert_newer_changes(draft: Draft, latest: DataFrame) -> DataFrame:
    return _CATALOG.merge(draft, _filter_newer_changes(draft, latest))


class StoredCatalog:
    """A persisted table of staging rows, updated incrementally from the change feed."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._store = Store(spark, location)

    def exists(self) -> bool:
        """Return whether a catalog has been loaded at this location."""
        return _CATALOG.name in self._store.snapshot()

    def load(self, titles: DataFrame) -> None:
        """Run a full load from ``titles``, replacing any existing state."""
        draft = self._store.draft()
        _init_catalog(draft, titles.select(*STAGING_COLUMNS))
        draft.publish()

    def apply(self, changes: DataFrame) -> None:
        """Merge raw changes atomically, keeping the latest per ID regardless of arrival order or duplicates."""
        draft = self._store.draft()
        missing_id_changes = changes.where(~has_id()).dropDuplicates(["change_id"])
        if MISSING_ID_TABLE in draft:
            missing_id_changes = missing_id_changes.join(
                draft.read(MISSING_ID_TABLE), "change_id", "left_anti"
            )
        steps = [
            partial(_upsert_newer_changes, draft, _latest_changes(changes)),
            partial(draft.append, MISSING_ID_TABLE, missing_id_changes),
        ]
        with scratch_scope(self._store.spark):
            run_concurrently(self._store.spark, steps)
        draft.publish()

    def compact(self) -> None:
        """Compact all merged changes into the base table to speed up reads."""
        draft = self._store.draft()
        with scratch_scope(self._store.spark):
            _CATALOG.fold(draft)
        draft.publish()

    def titles(self) -> DataFrame:
        """Return the current titles, each with its last applied ``change_id``."""
        return (
            _CATALOG.read(self._store.snapshot())
            .where("NOT is_deleted")
            .select(*STAGING_COLUMNS, "change_id")
        )

    def unidentified_changes(self) -> DataFrame:
        """Return the changes quarantined for a missing ``imdb_id``."""
        return self._store.snapshot().read(MISSING_ID_TABLE)


class GenreTotals:
    """Persisted rated-title counts and mean ratings per genre, updated incrementally from changed titles.

    The summary stores title counts by genre and rating. Counts can be retracted exactly, whereas a running sum of
    ratings would accumulate floating-point error. The summary is small, so every version is retained.
    """

    _COLUMNS = ("imdb_id", "genre", "imdb_rating")
    _SUMMARY = "rating_counts"

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._store = Store(spark, location)

    def load(self, titles: DataFrame) -> None:
        """Run a full load from ``titles``, replacing any existing state."""
        draft = self._store.draft()
        _init_catalog(draft, titles.select(*self._COLUMNS))
        self._store_summary(draft, self._contributions(titles, 1), None)
        draft.publish()

    def apply(self, batch_month: date, changes: DataFrame) -> None:
        """Apply one month's raw changes. Replaying a month applies only the new changes and replaces its totals.

        Once a later month has been applied, earlier totals are final and late changes update the latest month.
        """
        self._apply(batch_month, _latest_changes(changes))

    def apply_by_arrival_month(self, changes: DataFrame) -> None:
        """Apply a change feed in one batch per calendar month of arrival."""
        batched = changes.withColumn(
            "batch_month", trunc(to_date("arrived_at"), "month")
        )
        latest = _latest_changes(batched, within=["batch_month"])
        latest = materialize(
            latest.select("batch_month", *self._COLUMNS, *CHANGE_ORDER, "is_deleted")
        )
        for (month,) in sorted(batched.select("batch_month").distinct().collect()):
            self._apply(month, latest.where(col("batch_month") == month))

    def history(self) -> DataFrame:
        """Return the genre totals as of each monthly batch."""
        snapshot = self._store.snapshot()
        summaries = snapshot.read(self._SUMMARY).where(
            col("version").isin(list(snapshot.progress.values()))
        )
        return summaries.groupBy("batch_month", "genre_name").agg(
            F.sum("n").alias("n_titles"),
            expr("sum(imdb_rating * n) / sum(n) AS avg_rating"),
        )

    def _apply(self, batch_month: date, latest: DataFrame) -> None:
        snapshot = self._store.snapshot()
        batch_month = max([batch_month, *map(date.fromisoformat, snapshot.progress)])
        draft = snapshot.draft()
        with scratch_scope(self._store.spark):
            if (
                snapshot.has_applied(batch_month.isoformat())
                and _filter_newer_changes(snapshot, latest).isEmpty()
            ):
                return
            merged = _upsert_newer_changes(draft, latest)
            replaced = _CATALOG.read(
                snapshot,
                lambda df: lookup_join(
                    df, merged.select("imdb_id"), ["imdb_id"], "semi"
                ),
            )
            added = merged.where("NOT is_deleted")
            removed = replaced.where("NOT is_deleted")
            summary = snapshot.read(self._SUMMARY).where(
                col("version") == snapshot.version
            )
            deltas = self._contributions(added, 1).unionByName(
                self._contributions(removed, -1)
            )
            self._store_summary(
                draft, summary.select(*deltas.columns).unionByName(deltas), batch_month
            )
        draft.mark_applied(batch_month.isoformat(), draft.version)
        draft.publish()

    @staticmethod
    def _contributions(titles: DataFrame, sign: int) -> DataFrame:
        by_genre = explode_distinct(
            require(titles, "imdb_rating"), "genre", "genre_name"
        )
        return by_genre.select(
            "genre_name", "imdb_rating", lit(sign).cast("bigint").alias("n")
        )

    def _store_summary(
        self, draft: Draft, counts: DataFrame, batch_month: date | None
    ) -> None:
        summary = (
            counts.groupBy("genre_name", "imdb_rating")
            .agg(F.sum("n").alias("n"))
            .where("n <> 0")
        )
        metadata_cols = {
            "version": lit(draft.version),
            "batch_month": lit(batch_month).cast("date"),
        }
        draft.append(self._SUMMARY, summary.withColumns(metadata_cols))
