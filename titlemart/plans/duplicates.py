"""Detect duplicate catalog rows that share an id or describe the same title."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    lower,
    replace,
    xxhash64,
    zeroifnull,
)

from titlemart.functions.text import trim_spaces
from titlemart.operators.graph import connected_components
from titlemart.operators.joins import lookup_join
from titlemart.operators.tabular import require, with_column_once
from titlemart.schema import STAGING_COLUMNS
from titlemart.sources.scratch import materialize


def _fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash to shuffle in place of the columns. xxhash64 skips nulls, so null flags are hashed too."""
    hash_inputs = [*columns, *map(isnull, columns)]
    return [xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)]


def find_duplicate_ids(titles: DataFrame) -> DataFrame:
    """Return each duplicated id and the fan-out it causes in the fact-to-bridge join."""
    n_genres = length("genre") - length(replace("genre", lit(","))) + 1
    versions = (
        require(titles, "imdb_id")
        .groupBy("imdb_id", *_fingerprint(STAGING_COLUMNS))
        .agg(count("*").alias("n_rows"), F.sum(zeroifnull(n_genres)).alias("n_items"))
    )
    id_counts = versions.groupBy("imdb_id").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_versions"),
        F.sum("n_items").alias("n_bridge_rows"),
    )
    return id_counts.where("n_rows > 1").withColumn(
        "n_matches", col("n_rows") * col("n_bridge_rows")
    )


def _links_to_first_record(titles: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Link each duplicate to the first record with its key, connecting the group without generating all pairs."""
    record_keys = require(titles, *key_columns).select(
        col("record_id").alias("src"), *key_columns
    )
    first_records = (
        record_keys.groupBy(*key_columns)
        .agg(F.min("src").alias("dst"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return lookup_join(record_keys, first_records, key_columns, "inner").select(
        "src", "dst"
    )


def group_duplicate_titles(titles: DataFrame) -> DataFrame:
    """Group records that match, directly or transitively, on id or on normalized title and year."""
    normalized = with_column_once(titles, "name", lower(trim_spaces("title"))).where(
        "name <> ''"
    )
    edges = _links_to_first_record(titles, ["imdb_id"]).unionByName(
        _links_to_first_record(normalized, ["year", "name"])
    )
    members = materialize(
        connected_components(edges).withColumnRenamed("node", "record_id")
    )
    groups = members.groupBy("component").agg(
        F.min("record_id").alias("group_id"), count("*").alias("group_size")
    )
    with_groups = lookup_join(
        titles.select("record_id"),
        lookup_join(members, groups, ["component"]),
        ["record_id"],
    )
    return with_groups.select(
        "record_id",
        coalesce("group_id", "record_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
