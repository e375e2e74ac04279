"""Outlier detection queries."""

from pyspark.sql import DataFrame, SparkSession

from titlemart.plans import outliers
from titlemart.queries import sql_parts as sql
from titlemart.sources.tables import staged_titles

GENRE_OUTLIERS_SQL = f"""
WITH scored AS (
    SELECT genre_name, record_id, imdb_rating,
           (imdb_rating - avg(imdb_rating) OVER peers) / nullif(stddev_samp(imdb_rating) OVER peers, 0) AS z
    FROM (SELECT *, unnest({sql.names("genre")}) AS genre_name FROM staged_titles)
    WINDOW peers AS (PARTITION BY genre_name) QUALIFY min(imdb_rating) OVER peers < max(imdb_rating) OVER peers
)
SELECT genre_name, record_id, imdb_rating, z AS z_score, {sql.OUTLIER_CLASS} AS outlier_class
FROM scored WHERE outlier_class <> 'normal'
"""


def genre_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rating outliers within each genre by z-score."""
    return outliers.genre_outliers(staged_titles(spark, data_dir))


ROBUST_RUNTIME_OUTLIERS_SQL = """
WITH centred AS (
    SELECT record_id, type AS type_name, runtime_min, median(runtime_min) OVER (PARTITION BY type) AS median_runtime
    FROM staged_titles WHERE type NOTNULL AND runtime_min NOTNULL
), scaled AS (
    SELECT *, median(abs(runtime_min - median_runtime)) OVER (PARTITION BY type_name) AS spread FROM centred
)
SELECT *, 0.6745 * (runtime_min - median_runtime) / nullif(spread, 0) AS score FROM scaled WHERE abs(score) > 3.5
"""


def robust_runtime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runtime outliers, such as hours parsed as minutes, by modified z-score within each content type."""
    return outliers.robust_runtime_outliers(staged_titles(spark, data_dir))


def clipped_rating_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rating outliers within each content type, including those masked by more extreme values."""
    return outliers.clipped_rating_outliers(staged_titles(spark, data_dir))


def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that are multivariate outliers, even if no individual measure is extreme."""
    return outliers.multivariate_outliers(staged_titles(spark, data_dir))


def zscore_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to 1000 titles from each outlier class."""
    return outliers.zscore_scatter_sample(staged_titles(spark, data_dir))
