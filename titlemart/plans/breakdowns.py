"""Catalog breakdowns by genre, country, decade and rating band. Rows are not deduplicated by ID."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    grouping_id,
    lit,
    try_divide,
    zeroifnull,
)

from titlemart.functions.labels import LOWEST_BAND, RATING_BANDS, rating_band
from titlemart.functions.numeric import to_millionths, rounded_mean, rounded_ratio
from titlemart.functions.parsing import award_nominations, award_wins
from titlemart.functions.periods import bucket
from titlemart.functions.text import distinct_items, first_item
from titlemart.operators.graph import build_cooccurrence_edges
from titlemart.operators.itemsets import find_frequent_itemsets
from titlemart.operators.joins import lookup_join
from titlemart.operators.ordering import first_k_per_group
from titlemart.operators.quantiles import value_counts, with_cumulative_counts
from titlemart.operators.tabular import explode_distinct, require
from titlemart.sources.scratch import materialize


def catalog_cube(titles: DataFrame) -> DataFrame:
    """Aggregate measures for every combination of type, primary country and decade, including all subtotals.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from null dimension values. Its bits mark the
    rolled-up dimensions: 4 for type, 2 for country and 1 for decade. Rows are pre-aggregated at the finest grain,
    so only those aggregates are expanded into the eight grouping sets.
    """
    dimensions = {
        "type_name": col("type"),
        "country_name": first_item("country"),
        "decade": bucket("year"),
    }
    pre_aggregated = (
        titles.withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(
            count("*"), count("imdb_rating"), F.sum("imdb_rating"), F.sum("imdb_votes")
        )
        .toDF(*dimensions, "n", "n_rated", "ratings", "votes")
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("n").alias("n_titles"),
        F.sum("n_rated").alias("n_rated"),
        try_divide(F.sum("ratings"), F.sum("n_rated")).alias("avg_rating"),
        F.sum("votes").alias("total_votes"),
    )
    return cube.select(
        "rolled_up", *dimensions, "n_titles", "n_rated", "avg_rating", "total_votes"
    )


def weighted_genre_totals(titles: DataFrame) -> DataFrame:
    """Compute additive genre totals by allocating each title's count, votes and rating evenly across its genres."""
    genre_list_totals = (
        titles.groupBy("genre")
        .agg(
            count("*"),
            count("imdb_rating"),
            F.sum("imdb_rating"),
            zeroifnull(F.sum("imdb_votes")),
        )
        .toDF("genre", "n", "n_rated", "ratings", "votes")
    )
    exploded = explode_distinct(
        genre_list_totals.withColumn("k", F.size(distinct_items("genre"))),
        "genre",
        "genre_name",
    )
    return exploded.groupBy("genre_name").agg(
        F.sum("n").alias("n_titles"),
        expr("sum(n / k) AS weighted_titles"),
        expr("sum(votes / k) AS weighted_votes"),
        expr("try_divide(sum(ratings / k), sum(n_rated / k)) AS weighted_rating"),
    )


def top_titles_per_genre(titles: DataFrame, k: int = 10) -> DataFrame:
    """Return the k highest-rated titles per genre and decade, breaking ties by most votes, then lowest record ID.

    Only titles at or above their group's k-th highest distinct rating can qualify, so only those are sorted.
    """
    group_cols = ["genre_name", "decade"]
    rated = require(titles, "imdb_rating", "year").withColumn("decade", bucket("year"))
    ratings = explode_distinct(
        rated.select("genre", "decade", "imdb_rating").distinct(), "genre", "genre_name"
    )
    top_ratings = first_k_per_group(
        ratings.drop("genre").distinct(), group_cols, [desc("imdb_rating")], k
    )
    cutoffs = top_ratings.groupBy(*group_cols).agg(F.min("imdb_rating").alias("cutoff"))
    candidates = lookup_join(
        explode_distinct(rated, "genre", "genre_name"), cutoffs, group_cols
    ).where("imdb_rating >= cutoff")
    order_by = [desc("imdb_rating"), desc_nulls_last("imdb_votes"), "record_id"]
    top_titles = first_k_per_group(candidates, group_cols, order_by, k)
    return top_titles.select(
        "genre_name",
        "decade",
        "position",
        "record_id",
        "title",
        "imdb_rating",
        "imdb_votes",
    )


def weighted_rating_rank(titles: DataFrame, prior_votes: int = 1000) -> DataFrame:
    """Rank titles by Bayesian average rating, using the catalog mean as a prior with weight ``prior_votes``."""
    rated = require(titles, "imdb_rating").where("imdb_votes >= 0")
    catalog_mean = lit(rated.agg(rounded_mean("imdb_rating", 2)).first()[0]).cast(
        "double"
    )
    weighted_sum = col("imdb_votes") * to_millionths(
        "imdb_rating"
    ) + prior_votes * to_millionths(catalog_mean)
    scored = rated.select(
        "record_id",
        rounded_ratio(weighted_sum, col("imdb_votes") + prior_votes, 4).alias("score"),
    )
    ranks = with_cumulative_counts(value_counts(scored, [], "score"), [], "score")
    return lookup_join(
        scored, ranks.selectExpr("score", "n_greater + 1 AS catalog_rank"), ["score"]
    )


def coproduction_pairs(titles: DataFrame) -> DataFrame:
    """Return co-producing country pairs with their shared title count, mean rating and Jaccard similarity."""
    country_list_totals = materialize(
        titles.groupBy("country")
        .agg(
            count("*").alias("n"),
            count("imdb_rating").alias("n_rated"),
            F.sum("imdb_rating").alias("ratings"),
        )
        .withColumn("countries", distinct_items("country"))
    )
    country_counts = (
        country_list_totals.withColumn("name", explode("countries"))
        .groupBy("name")
        .agg(F.sum("n"))
    )
    edges = build_cooccurrence_edges(
        country_list_totals,
        col("countries"),
        n=col("n"),
        n_rated=col("n_rated"),
        ratings=col("ratings"),
    )
    pairs = edges.where("src < dst").selectExpr(
        "src AS country_a",
        "dst AS country_b",
        "n AS n_titles",
        "try_divide(ratings, n_rated) AS avg_rating",
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            country_counts.toDF(f"country_{side}", f"n_{side}"),
            [f"country_{side}"],
        )
    return pairs.withColumn("overlap", expr("n_titles / (n_a + n_b - n_titles)")).drop(
        "n_a", "n_b"
    )


def recode_countries(titles: DataFrame, country_lookup: DataFrame) -> DataFrame:
    """Return each title's primary country as spelled, plus its standard name and region if found in the lookup."""
    return lookup_join(
        titles.select("record_id", first_item("country").alias("spelling")),
        country_lookup,
        ["spelling"],
    )


def awards_by_rating_band(titles: DataFrame) -> DataFrame:
    """Parse wins and nominations from the free-text awards column and aggregate them by rating band."""
    text_counts = (
        require(titles, "imdb_rating")
        .groupBy(rating_band("imdb_rating").alias("rating_band"), "awards")
        .count()
    )
    parsed = text_counts.withColumns(
        {"wins": award_wins("awards"), "nominations": award_nominations("awards")}
    )
    return parsed.groupBy("rating_band").agg(
        F.sum("count").alias("n_titles"),
        expr("sum(IF(wins > 0, count, 0)) AS n_winners"),
        expr("sum(wins * count) / sum(count) AS avg_wins"),
        expr("sum(nominations * count) / sum(count) AS avg_nominations"),
    )


def genre_band_rules(
    titles: DataFrame, min_titles: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Mine association rules from frequent genre itemsets of any size to rating bands, with confidence and lift.

    A rule must match at least ``min_titles`` titles in its band, and those must make up at least
    ``1 / support_divisor`` of all rated titles.
    """
    bands = [*RATING_BANDS, LOWEST_BAND]
    banded = require(titles, "imdb_rating").withColumn(
        "band", rating_band("imdb_rating")
    )
    genre_list_counts = materialize(
        banded.groupBy("genre").agg(
            *(count_if(col("band") == band).alias(band) for band in bands)
        )
    )
    band_sizes = genre_list_counts.agg(
        *(zeroifnull(F.sum(band)) for band in bands)
    ).first()
    n_rated = sum(band_sizes)
    min_count = max(min_titles, math.ceil(n_rated / support_divisor))
    itemsets = find_frequent_itemsets(
        genre_list_counts.withColumn("items", distinct_items("genre")), bands, min_count
    )

    stack_args = ", ".join(
        f"'{band}', {band}, bigint({size})" for band, size in zip(bands, band_sizes)
    )
    rules = itemsets.selectExpr(
        "array_join(items, ',') AS genres",
        f"{' + '.join(bands)} AS n_with_genres",
        f"stack({len(bands)}, {stack_args}) AS (rating_band, n_titles, n_in_band)",
    )
    return rules.where(col("n_titles") >= min_count).selectExpr(
        "genres",
        "rating_band",
        "n_titles",
        "n_titles / n_with_genres AS confidence",
        f"n_titles / n_with_genres / (n_in_band / {n_rated}) AS lift",
    )
