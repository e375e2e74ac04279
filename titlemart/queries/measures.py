"""Queries about measure distributions and the relationships between measures."""

from pyspark.sql import DataFrame, SparkSession

from titlemart.plans import measures
from titlemart.queries import sql_parts as sql
from titlemart.sources.tables import staged_titles

_MEASURE_VALUES_SQL = """(
    SELECT *, unnest(['imdb_rating', 'imdb_votes', 'metascore', 'runtime_min', 'year']) AS measure,
           unnest([imdb_rating, imdb_votes, metascore, runtime_min, year]) AS value
    FROM staged_titles
)"""

MEASURE_SUMMARY_SQL = f"""
SELECT type AS type_name, measure, count(value) AS n_values, count(*) - count(value) AS n_null, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM {_MEASURE_VALUES_SQL} WHERE type NOTNULL GROUP BY 1, 2
"""


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each measure by content type."""
    return measures.measure_summary(staged_titles(spark, data_dir))


GENRE_CORRELATION_MATRIX_SQL = f"""
WITH cells AS (SELECT record_id, measure, value, unnest({sql.names("genre")}) AS genre_name FROM {_MEASURE_VALUES_SQL})
SELECT genre_name, a.measure AS measure_a, b.measure AS measure_b, count(a.value + b.value) AS n_pairs,
       {sql.correlation("a.value", "b.value")} AS correlation
FROM cells AS a JOIN cells AS b USING (record_id, genre_name) WHERE a.measure < b.measure GROUP BY 1, 2, 3
"""


def genre_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measures within each genre."""
    return measures.genre_correlation_matrix(staged_titles(spark, data_dir))


RANK_CORRELATIONS_SQL = f"""
WITH ranked AS (
    SELECT measure, (rank() OVER by_value + count(*) OVER by_value) / 2 AS x,
           (rank() OVER by_rating + count(*) OVER by_rating) / 2 AS y
    FROM {_MEASURE_VALUES_SQL} WHERE value NOTNULL AND imdb_rating NOTNULL
    WINDOW by_value AS (PARTITION BY measure ORDER BY value), by_rating AS (PARTITION BY measure ORDER BY imdb_rating)
)
SELECT measure, count(x) AS n_pairs, {sql.correlation("x", "y")} AS correlation
FROM (SELECT unnest(['runtime_min', 'imdb_votes', 'metascore']) AS measure) LEFT JOIN ranked USING (measure)
GROUP BY measure
"""


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman rank correlations with the rating, which are robust to long-tailed vote counts."""
    return measures.rank_correlations(staged_titles(spark, data_dir))


def rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple linear regression of rating on runtime, Metascore and votes."""
    return measures.rating_regression(staged_titles(spark, data_dir))


def measure_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of rating, votes, Metascore and runtime."""
    return measures.compute_principal_components(staged_titles(spark, data_dir))
