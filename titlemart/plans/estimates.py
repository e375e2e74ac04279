"""Approximate aggregates from fixed-size sketches, for when exact results would shuffle too much data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    year,
)

from titlemart.functions.parsing import null_if_missing
from titlemart.functions.text import distinct_items, first_item
from titlemart.operators.ordering import top_k
from titlemart.operators.sizing import repartition_if_small
from titlemart.operators.tabular import explode_distinct, require, union_all
from titlemart.sources.scratch import materialize

# 2**14 registers give a standard error of 0.8%, in about 8 KB.
_SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

_SUMMARIES_PER_MERGE = 64

# Maps each role to the export column that lists its people.
_ROLES = {"director": "director", "actor": "actors"}


def director_sketches(titles: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of directors for each genre and year added."""
    credits = explode_distinct(
        explode_distinct(require(titles, "added_at"), "director", "name"),
        "genre",
        "genre_name",
    )
    by_genre_year = credits.groupBy("genre_name", year("added_at").alias("added_year"))
    return by_genre_year.agg(hll_sketch_agg("name", _SKETCH_BITS).alias("sketch"))


def estimate_distinct_directors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct directors per genre, by year and overall. The sketches may come from multiple loads."""
    with_periods = sketches.withColumn(
        "period", explode(array(col("added_year").cast("string"), lit("all")))
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return with_periods.groupBy("genre_name", "period").agg(
        estimate.alias("n_directors")
    )


def estimate_vote_quantiles(
    titles: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate vote count percentiles for each primary country."""
    estimates = percentile_approx(
        "imdb_votes", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    country_stats = (
        require(titles, "country", "imdb_votes")
        .groupBy(first_item("country").alias("country_name"))
        .agg(
            count("*").alias("n_titles"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
    )
    exploded = country_stats.select(
        "*", explode("estimates").alias("percentile", "votes")
    )
    return exploded.select("country_name", "percentile", "n_titles", "votes")


def find_most_credited_people(raw: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return the directors and actors with at least ``1 / inverse_support`` of their role's credits.

    Fixed-size sketches find every possible candidate, and a second pass counts only those. The long tail of rare
    names is never shuffled.
    """
    raw_names = repartition_if_small(raw.select(*_ROLES.values()))
    name_arrays = raw_names.select(
        *(
            distinct_items(null_if_missing(column)).alias(role)
            for role, column in _ROLES.items()
        )
    )
    credits = name_arrays.unpivot([], list(_ROLES), "role", "names").select(
        "role", explode("names").alias("person_name")
    )
    candidates = _heavy_hitter_candidates(credits, inverse_support).withColumn(
        "candidate", col("person_name")
    )
    counts = (
        credits.join(broadcast(candidates), ["role", "person_name"], "left")
        .groupBy("role", "candidate")
        .count()
    )
    with_totals = counts.selectExpr(
        "*", "sum(count) OVER (PARTITION BY role) AS n_in_role"
    )
    heavy_hitters = with_totals.where(
        isnotnull("candidate") & (col("count") * inverse_support >= col("n_in_role"))
    )
    return heavy_hitters.selectExpr(
        "role", "candidate AS person_name", "count AS n_credits"
    )


def _heavy_hitter_candidates(credits: DataFrame, inverse_support: int) -> DataFrame:
    """Return up to ``4 * inverse_support`` names per role, including all with a share >= ``1 / inverse_support``.

    Each task merges sketches from a bounded number of input partitions. Each merged sketch emits only its top names,
    which undercounts any name by less than a quarter of the support threshold. The counts are then summed by name.
    """
    max_candidates = 4 * inverse_support
    most_frequent = expr(
        f"approx_top_k(person_name, {max_candidates}, {4 * max_candidates})"
    )
    merge_groups = credits.withColumn(
        "branch", floor(spark_partition_id() / _SUMMARIES_PER_MERGE)
    )
    partial_counts = (
        merge_groups.groupBy("role", "branch")
        .agg(most_frequent.alias("names"))
        .select("role", inline("names"))
    )
    totals = materialize(
        partial_counts.groupBy("role", col("item").alias("person_name")).agg(
            F.sum("count").alias("n")
        )
    )
    return union_all(
        top_k(totals.where(col("role") == role), "n", max_candidates, ["person_name"])
        for role in _ROLES
    )
