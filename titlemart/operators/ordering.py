"""Top-k selection, deduplication by key and global row numbering."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from titlemart.functions import ColumnOrName
from titlemart.sources.scratch import materialize

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION_ID = 2**33


def top_k(rows: DataFrame, by: ColumnOrName, k: int, ties: Sequence[str]) -> DataFrame:
    """Return the k rows with the largest ``by`` value, breaking ties by ``ties`` ascending. Nulls sort last."""
    return rows.orderBy(desc_nulls_last(by), *map(asc_nulls_last, ties)).limit(k)


def preview(rows: DataFrame, order_by: Sequence[str], n: int = 3) -> DataFrame:
    """Return the first n rows in ascending order, with nulls last."""
    return rows.orderBy(*map(asc_nulls_last, order_by)).limit(n)


def first_k_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    name: str = "position",
) -> DataFrame:
    """Return the first k rows of each group, numbered from 1.

    For k up to 1000, Spark applies the limit before the shuffle, so each task shuffles at most k rows per group.
    """
    ranked = rows.withColumn(
        name, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.where(col(name) <= k).withColumn(name, col(name).cast("bigint"))


def latest_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values."""
    return first_k_per_group(
        rows, key_cols, [desc(name) for name in order_by], 1, "_place"
    ).drop("_place")


def filter_newer_than(
    rows: DataFrame, existing: DataFrame, key_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``order_by`` values exceed those of every existing row with the same key.

    Both inputs should already be reduced to one or a few rows per key.
    """
    versions = existing.select(
        col(key_col).alias("_key"), struct(*order_by).alias("_stamp")
    )
    return rows.join(
        versions,
        (col(key_col) == col("_key")) & (struct(*order_by) <= col("_stamp")),
        "left_anti",
    )


def with_position(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str = "position",
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers in the given order without moving all rows to a single partition.

    The input partition ID acts as a salt, so even heavily duplicated sort keys span several range partitions.
    """
    partitioned = rows.withColumn("_input", spark_partition_id()).repartitionByRange(
        *order_by, "_input"
    )
    return number_sorted(
        partitioned.sortWithinPartitions(*order_by).drop("_input"), name, start
    )


def number_few(rows: DataFrame, name: str = "position", start: int = 0) -> DataFrame:
    """Add row numbers to a single-partition result, such as a top-k or global aggregate, without materializing it."""
    return rows.select((monotonically_increasing_id() + start).alias(name), "*")


def number_sorted(rows: DataFrame, name: str = "position", start: int = 0) -> DataFrame:
    """Add consecutive row numbers to a DataFrame that has just been sorted.

    Rows are numbered within each partition and materialized to keep those numbers stable. Adding a per-partition
    offset then makes them globally consecutive.
    """
    local_index = monotonically_increasing_id() % _ROWS_PER_PARTITION_ID
    numbered = materialize(
        rows.withColumns({"_range": spark_partition_id(), "_number": local_index})
    )
    partition_offset = lit(start)
    if len(numbered.inputFiles()) > 1:
        sizes = dict(numbered.groupBy("_range").count().collect())
        offsets = accumulate(
            (sizes.get(part_id, 0) for part_id in range(max(sizes, default=0))),
            initial=start,
        )
        partition_offset = get(
            from_json(lit(json.dumps(list(offsets))), "array<bigint>"), "_range"
        )
    return numbered.select(
        (partition_offset + col("_number")).alias(name), *rows.columns
    )
