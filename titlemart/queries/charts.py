"""Queries that produce chart data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from titlemart.plans import charts, reports
from titlemart.plans.star import StagedStarSchema, open_warehouse
from titlemart.plans.warehouse import build_warehouse
from titlemart.queries import reports as report_queries
from titlemart.queries import sql_parts as sql
from titlemart.schema import CONTENT_TYPES
from titlemart.sources.scratch import scratch_path
from titlemart.sources.tables import staged_titles

ADDITIONS_MATRIX_SQL = """
SELECT year(added_at) || ' Q' || quarter(added_at) AS period, count(*) FILTER (type = 'episode') AS episode,
       count(*) FILTER (type = 'movie') AS movie, count(*) FILTER (type = 'series') AS series
FROM staged_titles WHERE added_at NOTNULL AND type NOTNULL GROUP BY 1
"""


def additions_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot quarterly additions into episode, movie and series columns."""
    return charts.additions_matrix(
        StagedStarSchema(staged_titles(spark, data_dir)), CONTENT_TYPES
    )


DECADE_TREND_SINCE_SQL = f"SELECT * FROM ({report_queries.DECADE_TREND_SQL}) WHERE decade >= 1940 ORDER BY decade"


def decade_trend_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decade trend for the charted range, 1940 onward."""
    return reports.decade_trend(
        StagedStarSchema(staged_titles(spark, data_dir)), charts.FIRST_CHARTED_YEAR
    )


CORRELATION_PAIRS_SQL = f"""
SELECT metric, value, CASE WHEN value < 0 THEN 'negative' WHEN value >= 0 THEN 'non_negative' END AS direction
FROM ({report_queries.METRIC_CORRELATIONS_SQL})
UNPIVOT INCLUDE NULLS (value FOR metric IN (corr_runtime, corr_votes, corr_metascore))
"""


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the three rating correlations into rows and label each with its sign."""
    return charts.correlation_pairs(StagedStarSchema(staged_titles(spark, data_dir)))


ZSCORE_DISTRIBUTION_SQL = f"""
SELECT row_number() OVER (ORDER BY {sql.Z_SCORE}, title NULLS LAST, imdb_rating) - 1 AS position, title, imdb_rating,
       {sql.Z_SCORE} AS z_score, {sql.OUTLIER_CLASS} AS outlier_class
FROM {sql.titles_with_z_score()}
"""


def zscore_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated title's z-score, outlier class and global sort position."""
    return charts.zscore_distribution(StagedStarSchema(staged_titles(spark, data_dir)))


OUTLIER_LABELS_SQL = f"""
SELECT position, {sql.TITLE_LABEL} AS label, z_score, outlier_class
FROM ({ZSCORE_DISTRIBUTION_SQL}) WHERE outlier_class <> 'normal'
"""


def outlier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating outlier with its position in the full distribution and a truncated label."""
    return charts.outlier_labels(StagedStarSchema(staged_titles(spark, data_dir)))


def _build_chart_data(
    titles: DataFrame, chart_specs: Mapping[str, charts.Chart]
) -> DataFrame:
    spark = titles.sparkSession
    root = scratch_path(spark, "warehouse")
    build_warehouse(titles, root)
    published = charts.publish_charts(
        open_warehouse(spark, root), scratch_path(spark, "charts"), chart_specs
    )
    return charts.union_charts(published, chart_specs)


OVERVIEW_CHART_DATA_SQL = f"""
WITH additions AS (SELECT year || ' Q' || quarter AS period, * FROM ({report_queries.QUARTERLY_ADDITIONS_SQL}))
SELECT 1 AS chart, genre_name AS category, 'avg_rating' AS series, avg_rating AS value
FROM ({report_queries.TOP_GENRES_SQL})
UNION ALL
SELECT 2, period, type_name, coalesce(n_titles, 0)
FROM (SELECT DISTINCT type_name, unnest((SELECT list(DISTINCT period) FROM additions)) AS period FROM additions)
LEFT JOIN additions USING (period, type_name)
UNION ALL
SELECT 3, country_name, unnest(['n_titles', 'avg_rating']), unnest([n_titles, avg_rating])
FROM ({report_queries.TOP_COUNTRIES_SQL})
UNION ALL
SELECT 4, CAST(decade AS VARCHAR), unnest(['n_titles', 'avg_rating']), unnest([n_titles, avg_rating])
FROM ({DECADE_TREND_SINCE_SQL})
UNION ALL
SELECT 5, type_name, unnest(['n_titles', 'avg_rating', 'avg_runtime_min']),
       unnest([n_titles, avg_rating, avg_runtime_min])
FROM ({report_queries.TYPE_COMPARISON_SQL})
"""


def overview_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and publish the data for the genre, additions, country, decade and type charts."""
    return _build_chart_data(staged_titles(spark, data_dir), charts.OVERVIEW_CHARTS)


STATISTICS_CHART_DATA_SQL = f"""
SELECT 6 AS chart, list_position(['corr_runtime', 'corr_votes', 'corr_metascore'], metric) - 1 AS position, value,
       direction AS category, metric AS label
FROM ({CORRELATION_PAIRS_SQL})
UNION ALL
SELECT 7, position, z_score, outlier_class, CASE WHEN outlier_class <> 'normal' THEN {sql.TITLE_LABEL} END
FROM ({ZSCORE_DISTRIBUTION_SQL})
"""


def statistics_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and publish the data for the correlation bar chart and labelled z-score scatter plot."""
    return _build_chart_data(staged_titles(spark, data_dir), charts.STATISTICS_CHARTS)
