"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from titlemart.operators.key_filter import KeyBloomFilter
from titlemart.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    with_file_size_stats,
)
from titlemart.session import get_shuffle_partitions

_SALT = "_salt"
_MAY_MATCH = "_may_match"

# Hot key detection samples roughly this many bytes of a table, subject to a minimum sampling fraction.
_SAMPLE_BYTES = 2**20
_MIN_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key. Supports inner, left, left_semi and left_anti joins.

    If Spark already estimates the lookup table as broadcastable, it picks the strategy. Otherwise the table is
    materialized and measured. If it then fits, it is broadcast to avoid shuffling ``df``; if not, hot keys are salted.
    """
    if fits_broadcast(lookup_df):
        return _left_columns_first(df.join(lookup_df, list(join_keys), how), df)
    lookup_df = with_file_size_stats(lookup_df)
    if fits_broadcast(lookup_df):
        return _left_columns_first(
            df.join(broadcast(lookup_df), list(join_keys), how), df
        )
    return salted_join(df, lookup_df, join_keys, how, find_hot_keys(df, join_keys))


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``lookup_join`` on wide rows with a low match rate, shuffling only the rows that pass a Bloom filter.

    Join types that keep unmatched rows read the filtered-out rows in a second scan.
    """
    lookup_df = with_file_size_stats(lookup_df)
    if (
        fits_broadcast(lookup_df)
        or df.select(*join_keys).dtypes != lookup_df.select(*join_keys).dtypes
    ):
        return lookup_join(df, lookup_df, join_keys, how)
    flagged_df = KeyBloomFilter(lookup_df, join_keys).mark(df, join_keys, _MAY_MATCH)
    joined_df = lookup_join(
        flagged_df.where(col(_MAY_MATCH)).drop(_MAY_MATCH), lookup_df, join_keys, how
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(
        flagged_df.where(~col(_MAY_MATCH)).drop(_MAY_MATCH), allowMissingColumns=True
    )


def find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each key that would fill over half a shuffle partition (fewer than two per partition).

    Key frequencies are estimated from a sample. This only affects how rows are distributed across tasks, never results.
    """
    fraction = min(
        1.0,
        max(
            _MIN_SAMPLE_FRACTION,
            _SAMPLE_BYTES / (estimated_bytes(df.select(*join_keys)) + 1),
        ),
    )
    key_counts_df = (
        df.select(xxhash64(*join_keys).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    skew_threshold = key_counts_df.agg(
        F.sum("count") / (2 * get_shuffle_partitions(df.sparkSession))
    ).scalar()
    hot_keys_df = key_counts_df.where(
        col("count") > greatest(skew_threshold, lit(_MIN_SAMPLE_COUNT))
    )
    return sorted(row.key for row in hot_keys_df.collect())


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    hot_key_hashes: Sequence[int],
) -> DataFrame:
    """Run a shuffle join, salting the keys from ``find_hot_keys`` to spread their rows across tasks.

    The salt is a hash of one non-key column and the input partition id. This spreads even exact duplicates and,
    unlike a random salt, is deterministic across task retries.
    """
    if not hot_key_hashes:
        return _left_columns_first(df.join(lookup_df, list(join_keys), how), df)
    n_salts = 2 * get_shuffle_partitions(df.sparkSession)
    is_hot_key = xxhash64(*join_keys).isin(*hot_key_hashes)
    non_key_cols = [
        name
        for name, data_type in df.dtypes
        if name not in join_keys and data_type in ("bigint", "string")
    ]
    salt = pmod(F.hash(spark_partition_id(), *non_key_cols[:1]), n_salts)
    salted_df = df.withColumn(_SALT, when(is_hot_key, salt).otherwise(0))
    replicated_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), when(is_hot_key, n_salts - 1).otherwise(0)))
    )
    return _left_columns_first(
        salted_df.join(replicated_df, [*join_keys, _SALT], how).drop(_SALT), df
    )


def prune_buckets(bucketed_df: DataFrame, df: DataFrame, join_key: str) -> DataFrame:
    """Filter a bucketed table to the join keys in ``df`` if there are only a few, so other buckets aren't read."""
    n_buckets = get_shuffle_partitions(df.sparkSession)
    key_values = [
        value for (value,) in df.select(join_key).distinct().take(n_buckets + 1)
    ]
    return (
        bucketed_df
        if len(key_values) > n_buckets
        else bucketed_df.where(col(join_key).isin(key_values))
    )


def _left_columns_first(joined_df: DataFrame, left_df: DataFrame) -> DataFrame:
    return joined_df.select(
        *left_df.columns,
        *(name for name in joined_df.columns if name not in left_df.columns)
    )
