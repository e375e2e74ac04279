"""An exactly-once streaming sink that writes to a store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from titlemart.session import settings
from titlemart.sources.scratch import scratch_scope
from titlemart.sources.store import Draft, Store

_SOURCE = "stream"
_MAX_FOLDERS_PER_TABLE = 64

# State outgrows executor memory, so keep it on local disk in RocksDB, with changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the callback that applies each micro-batch to the stored tables."""

    rows: DataFrame
    store_batch: Callable[[Draft, DataFrame], object]
    output_mode: str = "append"

    def start(self, location: str, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` (e.g. "1 minute"); if omitted, process available data and stop.

        Table changes are committed together with the batch ID, so a batch that Spark retries after a failure is
        written only once. The checkpoint is also stored under ``location``.
        """
        spark = self.rows.sparkSession
        snapshot = Store(spark, location).snapshot()

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal snapshot
            if snapshot.has_applied(_SOURCE, batch_id):
                # The batch must still be evaluated, or the state store would miss its updates.
                batch_df.write.format("noop").mode("append").save()
                return
            draft = snapshot.draft()
            with scratch_scope(spark):
                self.store_batch(draft, batch_df)
            for table_name in draft.names:
                draft.consolidate(table_name, _MAX_FOLDERS_PER_TABLE)
            draft.mark_applied(_SOURCE, batch_id)
            snapshot = draft.publish()

        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            commit_batch
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with settings(
            spark,
            {key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()},
        ):
            return writer.option(
                "checkpointLocation", f"{location}/_checkpoint"
            ).start()
