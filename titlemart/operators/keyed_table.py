"""Merge-on-read upserts and deletes for a Parquet table, at a cost proportional to the batch rather than the table.

Scattered keys touch every file of a large table, so copy-on-write would rewrite all of it. Instead, each batch is
appended to a separate change log table, which is applied with an anti-join at read time. The change log is compacted
into the base table once it reaches a set fraction of that table's size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, rank

from titlemart.operators.joins import lookup_join
from titlemart.sources.store import Draft, Snapshot

DELETED = "_deleted"

_VERSION = "_version"
_COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class KeyedTable:
    """A stored table that supports upserts by key. Its change log is compacted every ``tidy_every`` batches."""

    name: str
    key: Sequence[str]
    tidy_every: int = 16

    @property
    def _edits(self) -> str:
        return f"{self.name}_edits"

    def read(
        self,
        snapshot: Snapshot,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows. The optional ``filter_fn`` is applied before the anti-join to reduce its input."""
        base_df = filter_fn(snapshot.read(self.name))
        if self._edits not in snapshot:
            return base_df
        unchanged_df = lookup_join(
            base_df, snapshot.read(self._edits).select(*self.key), self.key, "left_anti"
        )
        return unchanged_df.unionByName(
            filter_fn(_drop_tombstones(self._last_edits(snapshot)))
        )

    def read_with_superseded(self, snapshot: Snapshot) -> DataFrame:
        """Read the current rows plus some superseded ones with a plain scan, for queries that tolerate stale rows."""
        base_df = snapshot.read(self.name)
        return (
            base_df.unionByName(_drop_tombstones(snapshot.read(self._edits)))
            if self._edits in snapshot
            else base_df
        )

    def replace(self, draft: Draft, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Duplicate and null keys are allowed."""
        draft.write(self.name, df)
        draft.drop(self._edits)

    def merge(self, draft: Draft, batch_df: DataFrame) -> DataFrame:
        """Upsert a batch, replacing all existing rows for each of its non-null keys. Call at most once per draft.

        A row with ``DELETED`` set to true is a tombstone that only deletes its key. Returns the batch as stored.
        """
        if DELETED not in batch_df.columns:
            batch_df = batch_df.withColumn(DELETED, lit(False))
        if self.name not in draft:
            return draft.replace(self.name, _drop_tombstones(batch_df))
        appended_df = draft.append(
            self._edits,
            batch_df.withColumn(_VERSION, lit(draft.version).cast("bigint")),
        )
        if len(draft.folders(self._edits)) >= self.tidy_every:
            if draft.size(self._edits) >= _COMPACTION_RATIO * draft.size(self.name):
                self.fold(draft)
            else:
                draft.write(self._edits, self._last_edits(draft))
        return appended_df.drop(_VERSION, DELETED)

    def fold(self, draft: Draft) -> None:
        """Compact the change log into the base table, so that reads are a plain scan again."""
        if self._edits in draft:
            self.replace(draft, self.read(draft))

    def _last_edits(self, snapshot: Snapshot) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc(_VERSION))
        )
        return (
            snapshot.read(self._edits)
            .withColumn("_age", version_rank)
            .where("_age = 1")
            .drop("_age")
        )


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.where(~col(DELETED)).drop(DELETED, _VERSION)
