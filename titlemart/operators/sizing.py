"""Table size estimates for broadcast and repartitioning decisions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from titlemart.sources.scratch import materialize

_ROW_GROUP_BYTES = 96 * 2**20
_MIN_BYTES_PER_TASK = 256 * 2**10


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For file-backed tables, it is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table's size is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def with_file_size_stats(df: DataFrame) -> DataFrame:
    """Materialize if needed to get file-based size statistics. Spark greatly overestimates aggregates and joins."""
    plan = df._jdf.queryExecution().optimizedPlan()
    is_plain_scan = (
        (plan.child() if plan.nodeName() == "Project" else plan).children().isEmpty()
    )
    return df if is_plain_scan else materialize(df)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work. Large inputs are never shuffled.

    A small file is a single row group or unsplittable text, so it would otherwise be processed by one task.
    """
    size_bytes = estimated_bytes(df)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    needs_repartition = size_bytes <= _ROW_GROUP_BYTES and n_partitions > max(
        1, len(df.inputFiles())
    )
    return df.repartition(n_partitions) if needs_repartition else df


def limit_rows_per_task(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition a file-backed table if any partition has more than ``rows_per_task`` rows.

    Use this for rows that expand after being read, since Spark sizes input partitions by bytes on disk.
    Repartitioned rows are sorted deterministically so that seeded random values are reproducible.
    """
    n_rows, max_rows = (
        df.groupBy(spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    if not n_rows or max_rows <= rows_per_task:
        return df
    n_partitions = max(
        math.ceil(n_rows / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(n_partitions).sortWithinPartitions(xxhash64(*df.columns))
