"""Distributions of the catalog's measures and the relationships between them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnull,
    log1p,
    stddev_samp,
)

from titlemart.functions.numeric import round_to
from titlemart.operators.correlations import pair_moments, pooled_correlations
from titlemart.operators.joins import lookup_join
from titlemart.operators.moments import compute_joint_moments
from titlemart.operators.quantiles import (
    centred_rank,
    quantile,
    value_counts,
    with_cumulative_counts,
)
from titlemart.operators.tabular import explode_distinct, require, create_local_table
from titlemart.schema import MEASURES
from titlemart.sources.scratch import materialize

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def filter_complete_measures(titles: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep titles that have all the measures. These may include ``log_votes``, which compresses the long tail."""
    with_log_votes = titles.where("imdb_votes >= 0").withColumn(
        "log_votes", log1p("imdb_votes")
    )
    return require(with_log_votes, *(name for name in measures if name != "log_votes"))


def measure_summary(titles: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact quartiles of each measure by content type."""
    group_keys = ["type_name", "measure"]
    with_type = require(titles, "type").withColumnRenamed("type", "type_name")
    unpivoted = with_type.unpivot("type_name", list(MEASURES), "measure", "value")
    moments = unpivoted.groupBy(*group_keys).agg(
        count("value").alias("n_values"),
        count_if(isnull("value")).alias("n_null"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("stddev"),
    )
    quartiles = (
        quantile("value", fraction).alias(name) for name, fraction in _QUARTILES.items()
    )
    order_stats = (
        with_cumulative_counts(
            value_counts(unpivoted, group_keys, "value"), group_keys, "value"
        )
        .groupBy(*group_keys)
        .agg(
            F.min("value").alias("min_value"),
            *quartiles,
            F.max("value").alias("max_value")
        )
    )
    return moments.join(order_stats, group_keys, "left")


def genre_correlation_matrix(titles: DataFrame) -> DataFrame:
    """Compute the correlation of each pair of measures per genre, using pairwise-complete titles.

    Moments are computed once per distinct genre list and then pooled, which avoids exploding titles by genre.
    """
    genre_list_moments = materialize(
        pair_moments(require(titles, "genre"), ["genre"], MEASURES)
    )
    pooled = pooled_correlations(
        explode_distinct(genre_list_moments, "genre", "genre_name"), ["genre_name"]
    )
    renamed = pooled.withColumnsRenamed({"a": "measure_a", "b": "measure_b"})
    return renamed.withColumn("correlation", round_to("correlation", 4))


def rank_correlations(
    titles: DataFrame,
    measures: Sequence[str] = ("runtime_min", "imdb_votes", "metascore"),
) -> DataFrame:
    """Compute each measure's Spearman correlation with the rating, using value-pair counts to avoid sorting titles."""
    unpivoted = require(titles, "imdb_rating").unpivot(
        "imdb_rating", list(measures), "measure", "other"
    )
    pair_counts = materialize(
        value_counts(unpivoted, ["measure", "imdb_rating"], "other")
    )
    group_keys = ["measure", "side"]
    side_values = pair_counts.unpivot(
        ["measure", "n"], ["imdb_rating", "other"], "side", "value"
    )
    ranks = with_cumulative_counts(
        value_counts(side_values, group_keys, "value", weight="n"), group_keys, "value"
    )
    for side, rank_column in (("imdb_rating", "x"), ("other", "y")):
        side_ranks = ranks.where(col("side") == side).select(
            "measure", "value", centred_rank()
        )
        pair_counts = lookup_join(
            pair_counts,
            side_ranks.toDF("measure", side, rank_column),
            ["measure", side],
        )
    spearman = expr("try_divide(sum(n * x * y), sqrt(sum(n * x * x) * sum(n * y * y)))")
    zero_counts = create_local_table(
        titles.sparkSession,
        [(name, 0) for name in measures],
        "measure string, n bigint",
    )
    return (
        pair_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("measure")
        .agg(F.sum("n").alias("n_pairs"), round_to(spearman, 4).alias("correlation"))
    )


def rating_regression(
    titles: DataFrame,
    predictors: Sequence[str] = ("runtime_min", "metascore", "log_votes"),
) -> DataFrame:
    """Fit a least-squares regression of the rating on the predictors, returning nulls if the solution isn't unique."""
    columns = [*predictors, "imdb_rating"]
    moments = compute_joint_moments(filter_complete_measures(titles, columns), columns)
    coefficients, r_squared = moments.least_squares() or ([None] * len(columns), None)
    rows = [
        (term, value, r_squared, moments.n_rows)
        for term, value in zip(["intercept", *predictors], coefficients)
    ]
    return create_local_table(
        titles.sparkSession,
        rows,
        "term string, coefficient double, r_squared double, n_titles bigint",
    )


def compute_principal_components(
    titles: DataFrame,
    measures: Sequence[str] = ("imdb_rating", "log_votes", "metascore", "runtime_min"),
) -> DataFrame:
    """Compute the principal components of the standardized measures and their explained variance ratios."""
    components = compute_joint_moments(
        filter_complete_measures(titles, measures), measures
    ).principal_components()
    rows = [
        (component_no, measure, loading, eigenvalue / len(measures))
        for component_no, (eigenvalue, eigenvector) in enumerate(components, start=1)
        for measure, loading in zip(measures, eigenvector)
    ]
    schema = "component int, measure string, loading double, variance_share double"
    return create_local_table(titles.sparkSession, rows, schema)
