"""Standard report queries, run individually on the staged titles or together on a materialized warehouse."""

from pyspark.sql import DataFrame, SparkSession

from titlemart.plans import reports
from titlemart.plans.end_to_end import run_all_stages
from titlemart.plans.star import StagedStarSchema
from titlemart.plans.warehouse import build_warehouse
from titlemart.queries import sql_parts as sql
from titlemart.sources.scratch import scratch_path
from titlemart.sources.tables import raw_titles, staged_titles

TOP_GENRES_SQL = f"""
SELECT genre_name, {sql.mean("imdb_rating", 2)} AS avg_rating, count(imdb_rating) AS n_titles
FROM staged_titles
JOIN (SELECT imdb_id, unnest({sql.items("genre")}) AS genre_name FROM staged_titles) USING (imdb_id)
GROUP BY 1 HAVING n_titles > 0 ORDER BY 2 DESC, 1 LIMIT 10
"""


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten genres by mean rating."""
    return reports.top_genres(StagedStarSchema(staged_titles(spark, data_dir)))


QUARTERLY_ADDITIONS_SQL = """
SELECT year(added_at) AS year, quarter(added_at) AS quarter, count(*) AS n_titles, type AS type_name
FROM staged_titles WHERE added_at NOTNULL AND type NOTNULL GROUP BY 1, 2, 4 ORDER BY 1, 2, 4
"""


def quarterly_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles added to the catalog by quarter and content type."""
    return reports.quarterly_additions(StagedStarSchema(staged_titles(spark, data_dir)))


TOP_COUNTRIES_SQL = f"""
SELECT {sql.MAIN_COUNTRY} AS country_name, count(*) AS n_titles, {sql.mean("imdb_rating", 2)} AS avg_rating,
       {sql.mean("runtime_min", 0)} AS avg_runtime_min
FROM staged_titles WHERE imdb_rating NOTNULL AND country NOTNULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten primary countries by number of rated titles."""
    return reports.top_countries(StagedStarSchema(staged_titles(spark, data_dir)))


DECADE_TREND_SQL = f"""
SELECT {sql.DECADE} AS decade, count(*) AS n_titles, {sql.mean("imdb_rating", 2)} AS avg_rating,
       {sql.mean("metascore", 1)} AS avg_metascore
FROM staged_titles WHERE imdb_rating NOTNULL AND year NOTNULL GROUP BY 1 ORDER BY 1
"""


def decade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title counts and mean scores by release decade."""
    return reports.decade_trend(StagedStarSchema(staged_titles(spark, data_dir)))


TYPE_COMPARISON_SQL = f"""
SELECT type AS type_name, count(*) AS n_titles, {sql.mean("runtime_min", 0)} AS avg_runtime_min,
       {sql.mean("imdb_rating", 2)} AS avg_rating, {sql.mean("imdb_votes", 0)} AS avg_votes,
       {sql.mean("metascore", 1)} AS avg_metascore
FROM staged_titles WHERE type NOTNULL GROUP BY 1 ORDER BY 1
"""


def type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare content types by title count and mean runtime, rating, votes and Metascore."""
    return reports.type_comparison(StagedStarSchema(staged_titles(spark, data_dir)))


RATING_BANDS_SQL = f"""
SELECT {sql.RATING_BAND} AS rating_band, type AS type_name, count(*) AS n_titles, {sql.mean("imdb_votes", 0)} AS avg_votes
FROM staged_titles WHERE imdb_rating NOTNULL AND type NOTNULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title counts and mean votes by rating band and content type."""
    return reports.rating_bands(StagedStarSchema(staged_titles(spark, data_dir)))


METRIC_CORRELATIONS_SQL = f"""
SELECT {sql.correlation("runtime_min", "imdb_rating")} AS corr_runtime,
       {sql.correlation("imdb_votes", "imdb_rating")} AS corr_votes,
       {sql.correlation("metascore", "imdb_rating")} AS corr_metascore, count(*) AS n_titles
FROM staged_titles WHERE runtime_min + imdb_rating + metascore NOTNULL
"""


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlations of runtime, votes and Metascore with the rating."""
    return reports.metric_correlations(StagedStarSchema(staged_titles(spark, data_dir)))


TOP_OUTLIERS_SQL = f"""
SELECT title, type AS type_name, imdb_rating, {sql.Z_SCORE} AS z_score, {sql.OUTLIER_CLASS} AS outlier_class
FROM {sql.titles_with_z_score("type NOTNULL")} ORDER BY round(abs(z), 12) DESC, 1 NULLS LAST, 2, 3 LIMIT 15
"""


def top_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen titles whose rating is furthest from the mean."""
    return reports.top_outliers(StagedStarSchema(staged_titles(spark, data_dir)))


_REPORT_TEXT_COLUMNS = (
    "genre_name",
    "type_name",
    "country_name",
    "rating_band",
    "title",
    "outlier_class",
)

RUN_WAREHOUSE_REPORTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, position, column_name,
           CASE WHEN column_name IN {_REPORT_TEXT_COLUMNS} THEN cell END AS text_value,
           CASE WHEN column_name NOT IN {_REPORT_TEXT_COLUMNS} THEN CAST(cell AS DOUBLE) END AS number_value
    FROM (SELECT row_number() OVER () AS position, CAST(COLUMNS(*) AS VARCHAR) FROM ({report_sql}))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (position))))
    """
    for name, report_sql in {
        "top_genres": TOP_GENRES_SQL,
        "quarterly_additions": QUARTERLY_ADDITIONS_SQL,
        "top_countries": TOP_COUNTRIES_SQL,
        "decade_trend": DECADE_TREND_SQL,
        "type_comparison": TYPE_COMPARISON_SQL,
        "rating_bands": RATING_BANDS_SQL,
        "metric_correlations": METRIC_CORRELATIONS_SQL,
        "top_outliers": TOP_OUTLIERS_SQL,
    }.items()
)


def run_warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, publish all eight reports from it, and return them unpivoted."""
    warehouse = build_warehouse(
        staged_titles(spark, data_dir), scratch_path(spark, "warehouse")
    )
    return reports.unpivot_reports(
        reports.publish_reports(warehouse, scratch_path(spark, "reports"))
    )


CATALOG_END_TO_END_SQL = f"WITH staged_titles AS (SELECT {sql.CLEANED_COLUMNS} FROM raw_titles) {RUN_WAREHOUSE_REPORTS_SQL}"


def catalog_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning, warehouse, report and chart stages on the raw export, and return the reports unpivoted."""
    return reports.unpivot_reports(
        run_all_stages(
            raw_titles(spark, data_dir), scratch_path(spark, "catalog")
        ).reports
    )
