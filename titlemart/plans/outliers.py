"""Outlier detection methods that go beyond a single catalog-wide z-score."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, try_divide

from titlemart.functions.labels import exceeds_threshold, outlier_class
from titlemart.operators.joins import lookup_join
from titlemart.operators.moments import (
    compute_joint_moments,
    with_weighted_group_zscore,
    with_group_zscore,
)
from titlemart.operators.quantiles import quantile, value_counts, with_cumulative_counts
from titlemart.operators.sampling import sample_per_group
from titlemart.operators.tabular import explode_distinct, require, union_all
from titlemart.plans.measures import filter_complete_measures
from titlemart.plans.reports import with_rating_zscores
from titlemart.sources.scratch import materialize

# The median absolute deviation (MAD) of a normal distribution, in standard deviations.
_MAD_SCALE_FACTOR = 0.6745


def _select_type_and_measure(titles: DataFrame, measure: str) -> DataFrame:
    return require(titles, "type", measure).select(
        "record_id", col("type").alias("type_name"), measure
    )


def genre_outliers(titles: DataFrame) -> DataFrame:
    """Return titles whose rating is a high or low outlier within one of their genres."""
    rated = explode_distinct(require(titles, "imdb_rating"), "genre", "genre_name")
    ratings = rated.select("genre_name", "record_id", "imdb_rating")
    scored = with_group_zscore(ratings, ["genre_name"], "imdb_rating", "z_score")
    return scored.withColumn("outlier_class", outlier_class("z_score")).where(
        "outlier_class <> 'normal'"
    )


def robust_runtime_outliers(titles: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Find runtime outliers per content type using the MAD-based modified z-score, which is robust to extremes."""
    group_keys = ["type_name"]

    def compute_medians(counts: DataFrame, column: str, alias: str) -> DataFrame:
        return (
            with_cumulative_counts(counts, group_keys, column)
            .groupBy(*group_keys)
            .agg(quantile(column, 0.5).alias(alias))
        )

    runtimes = _select_type_and_measure(titles, "runtime_min")
    runtime_counts = materialize(value_counts(runtimes, group_keys, "runtime_min"))
    medians = compute_medians(runtime_counts, "runtime_min", "median_runtime")
    deviations = lookup_join(runtime_counts, medians, group_keys).withColumn(
        "gap", expr("abs(runtime_min - median_runtime)")
    )
    mad_by_type = compute_medians(
        value_counts(deviations, group_keys, "gap", weight="n"), "gap", "spread"
    )
    with_stats = lookup_join(
        runtimes, medians.join(mad_by_type, group_keys), group_keys, "inner"
    )
    modified_zscore = try_divide(
        _MAD_SCALE_FACTOR * (col("runtime_min") - col("median_runtime")), "spread"
    )
    return with_stats.withColumn("score", modified_zscore).where(
        exceeds_threshold("score", threshold)
    )


def clipped_rating_outliers(titles: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Find rating outliers per content type by sigma clipping: remove outliers and rescore until none remain.

    Equal ratings get the same z-score, so the iterations run on rating counts; the titles are scanned only twice.
    """
    group_keys = ["type_name"]
    ratings = _select_type_and_measure(titles, "imdb_rating")
    remaining = materialize(value_counts(ratings, group_keys, "imdb_rating"))
    removed = []
    for round_no in count(1):
        scored = materialize(
            with_weighted_group_zscore(remaining, group_keys, "imdb_rating", "z_score")
        )
        is_outlier = exceeds_threshold("z_score", threshold)
        removed.append(
            scored.where(is_outlier).withColumn(
                "round_no", lit(round_no).cast("bigint")
            )
        )
        if removed[-1].isEmpty():
            break
        remaining = scored.where(~is_outlier).drop("z_score")
    outlier_ratings = union_all(removed).select(
        *group_keys, "imdb_rating", "round_no", "z_score"
    )
    return lookup_join(ratings, outlier_ratings, [*group_keys, "imdb_rating"], "inner")


def multivariate_outliers(titles: DataFrame, threshold: float = 18.47) -> DataFrame:
    """Find outliers by squared Mahalanobis distance. The default threshold flags 0.1% of normally distributed data."""
    measures = ["runtime_min", "metascore", "imdb_rating", "log_votes"]
    complete_titles = filter_complete_measures(titles, measures)
    distance_sq = compute_joint_moments(complete_titles, measures).mahalanobis_sq()
    distances = complete_titles.select(
        "record_id", "title", distance_sq.alias("distance_sq")
    )
    return distances.where(col("distance_sq") > threshold)


def zscore_scatter_sample(
    titles: DataFrame, sample_size: int = 1000, seed: int = 0
) -> DataFrame:
    """Sample each outlier class for plotting, with the number of titles that each point represents."""
    classified = with_rating_zscores(titles).select(
        "record_id", "imdb_rating", "outlier_class"
    )
    return sample_per_group(classified, "outlier_class", "record_id", sample_size, seed)
