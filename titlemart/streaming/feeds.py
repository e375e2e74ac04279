"""Streaming file sources, deduplication, and archive replay for backfilling a new job's tables."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, percentile_approx, unix_micros
from pyspark.sql.types import StructType, TimestampNTZType

from titlemart.functions.periods import utc_ntz_to_timestamp
from titlemart.operators.sizing import estimated_bytes
from titlemart.session import settings, get_shuffle_partitions
from titlemart.sources.csv_files import read_deliveries
from titlemart.sources.store import Snapshot, Store
from titlemart.streaming.sink import StreamJob

_PROCESSED_AT = "_processed_at"
_BYTES_PER_BATCH = 16 * 2**30
_ARCHIVE_BYTES_PER_STATE_PARTITION = 16 * 2**20


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder. A backlog is processed in size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", _BYTES_PER_BATCH)
        .parquet(folder)
    )


def read_csv_delivery_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream CSV files as they arrive under a folder, with the same schema as ``read_deliveries``."""
    return read_deliveries(
        spark.readStream.option("maxBytesPerTrigger", _BYTES_PER_BATCH), folder
    )


def deduplicate_stream(
    stream: DataFrame, key: str, horizon: str | None = None
) -> DataFrame:
    """Deduplicate a stream on a key column. Each Arrow batch is deduplicated first to reduce shuffle volume.

    By default, keys stay in state indefinitely. A ``horizon`` such as "30 days" acts as a state TTL: a key is evicted
    that long after it was processed, and a later duplicate is treated as new. The watermark uses processing time
    rather than event time, so late rows are never dropped.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(
                    batch[key].dictionary_encode("encode").indices, return_index=True
                )[1]
            )

    pre_deduplicated = stream.mapInArrow(deduplicate_batches, stream.schema)
    if horizon is None:
        return pre_deduplicated.dropDuplicates([key])
    watermarked = pre_deduplicated.withColumn(
        _PROCESSED_AT, current_timestamp()
    ).withWatermark(_PROCESSED_AT, horizon)
    return watermarked.dropDuplicatesWithinWatermark([key]).drop(_PROCESSED_AT)


def estimate_state_partitions(archive: DataFrame) -> int:
    """Estimate the state partition count from cores and data size, assuming the archive is the job's entire input."""
    spark = archive.sparkSession
    n_partitions = estimated_bytes(archive) // _ARCHIVE_BYTES_PER_STATE_PARTITION
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, n_partitions),
    )


def replay(
    archive: DataFrame,
    arrival_column: str,
    job_factory: Callable[[DataFrame], StreamJob],
    location: str,
    n_batches: int = 3,
    state_partitions: int | None = None,
) -> Snapshot:
    """Backfill a job at a new location from an archived feed, in batches ordered by ``arrival_column``.

    The job stops after each batch and resumes for the next, as it would under a scheduler. It can then continue
    on live data from ``<location>/inbox``. ``state_partitions`` defaults to the session's shuffle partition count
    and cannot be changed later.
    """
    spark = archive.sparkSession
    store = Store(spark, location)
    inbox = f"{location}/inbox"
    if store.files.exists(inbox):
        raise FileExistsError(
            f"{location} has been fed before; replaying into it would repeat rows"
        )
    is_timestamp_ntz = isinstance(
        archive.schema[arrival_column].dataType, TimestampNTZType
    )
    sort_key = (
        unix_micros(utc_ntz_to_timestamp(arrival_column))
        if is_timestamp_ntz
        else col(arrival_column)
    )
    quantiles = [i / n_batches for i in range(1, n_batches)]
    boundaries = (
        archive.agg(percentile_approx(sort_key, quantiles, 100)).first()[0] or []
    )
    for start, end in pairwise([float("-inf"), *sorted(set(boundaries)), float("inf")]):
        archive.where((sort_key > start) & (sort_key <= end)).write.mode(
            "append"
        ).parquet(inbox)
        job = job_factory(read_parquet_stream(spark, inbox, archive.schema))
        with settings(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    state_partitions or get_shuffle_partitions(spark)
                )
            },
        ):
            query = job.start(location)
        query.awaitTermination()
    return store.snapshot()
