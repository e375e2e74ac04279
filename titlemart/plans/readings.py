"""Incrementally update the stored catalog's scores from the polled readings feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    when,
)

from titlemart.operators.joins import lookup_join
from titlemart.operators.keyed_table import KeyedTable
from titlemart.operators.tabular import require
from titlemart.sources.scratch import scratch_scope
from titlemart.sources.store import Store

# Sort key that orders a title's readings from earliest to latest.
READING_ORDER = ("read_at", "reading_id")

POLLED_MEASURES = ("imdb_rating", "imdb_votes", "metascore")


class RatedCatalog:
    """A stored table of titles, uniquely keyed by ``record_id``, with scores updated from the readings feed."""

    _TITLES = KeyedTable("titles", ["record_id"])
    _LATEST = "latest_readings"

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._store = Store(spark, location)

    def load(self, titles: DataFrame) -> None:
        """Overwrite the catalog with the given titles and reset the readings state."""
        draft = self._store.draft()
        draft.start_over()
        self._TITLES.replace(
            draft, titles.withColumn("last_read_at", lit(None).cast("timestamp_ntz"))
        )
        draft.publish()

    def refresh(self, readings: DataFrame) -> None:
        """Update each measure to its latest non-null reading across all batches, merging only changed rows."""
        draft = self._store.draft()
        timestamped = require(readings, "imdb_id").select(
            "imdb_id",
            col("read_at").alias("last_read_at"),
            *(
                when(isnotnull(name), struct(*READING_ORDER, name)).alias(name)
                for name in POLLED_MEASURES
            ),
        )
        if self._LATEST in draft:
            timestamped = timestamped.unionByName(draft.read(self._LATEST))
        update_columns = ["last_read_at", *POLLED_MEASURES]
        latest_exprs = (F.max(name).alias(name) for name in update_columns)
        latest = draft.replace(
            self._LATEST, timestamped.groupBy("imdb_id").agg(*latest_exprs)
        )

        new_values = {
            name: coalesce(f"polled.{name}.{name}", name) for name in POLLED_MEASURES
        }
        new_values["last_read_at"] = col("polled.last_read_at")
        has_changed = array_max(
            array(*(~value.eqNullSafe(col(name)) for name, value in new_values.items()))
        )
        with scratch_scope(self._store.spark):
            polled = latest.select("imdb_id", struct(*update_columns).alias("polled"))
            matched = lookup_join(
                self._TITLES.read(draft), polled, ["imdb_id"], "inner"
            )
            self._TITLES.merge(
                draft, matched.where(has_changed).withColumns(new_values).drop("polled")
            )
        draft.publish()

    def titles(self) -> DataFrame:
        """Return the current titles, each with the timestamp of its latest reading."""
        return self._TITLES.read(self._store.snapshot())
