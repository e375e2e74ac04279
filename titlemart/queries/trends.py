"""Time series queries on the catalog."""

from pyspark.sql import DataFrame, SparkSession

from titlemart.plans import trends
from titlemart.queries import sql_parts as sql
from titlemart.sources.tables import raw_titles, staged_titles

CALENDAR_ROLLUP_SQL = """
WITH placed AS (
    SELECT unnest(['year', 'quarter', 'month', 'day']) AS level, unnest([NULL, 'year', 'quarter', 'month']) AS above,
           added_at, imdb_rating
    FROM staged_titles WHERE added_at NOTNULL
), periods AS (
    SELECT level, CAST(date_trunc(level, added_at) AS DATE) AS period_start, date_trunc(above, added_at) AS parent,
           count(*) AS n_titles, avg(imdb_rating) AS avg_rating
    FROM placed GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (parent), n_titles / sum(n_titles) OVER (PARTITION BY level, parent) AS parent_share FROM periods
"""


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up additions by year, quarter, month and day, with each period's share of its parent period."""
    return trends.calendar_rollup(staged_titles(spark, data_dir))


CATALOG_GROWTH_SQL = """
WITH added AS (
    SELECT type AS type_name, added_at, count(*) AS n FROM staged_titles
    WHERE type NOTNULL AND added_at NOTNULL GROUP BY 1, 2
), days AS (
    SELECT CAST(unnest(generate_series(min(added_at), max(added_at), INTERVAL 1 DAY)) AS DATE) AS day FROM added
), calendar AS (
    SELECT type_name, unnest((SELECT list(day) FROM days)) AS added_at FROM added GROUP BY type_name
)
SELECT type_name, added_at AS calendar_date, coalesce(n, 0) AS n_added,
       CAST(coalesce(sum(n) OVER by_day, 0) AS BIGINT) AS n_total,
       CAST(coalesce(sum(n) OVER (by_day RANGE INTERVAL 27 DAY PRECEDING), 0) AS BIGINT) AS n_last_28_days
FROM calendar LEFT JOIN added USING (type_name, added_at)
WINDOW by_day AS (PARTITION BY type_name ORDER BY added_at)
"""


def catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily running total of titles per type, including days with no additions."""
    return trends.catalog_growth(staged_titles(spark, data_dir))


GENRE_SHARE_TREND_SQL = f"""
WITH dated AS (
    SELECT year(added_at) AS year, quarter(added_at) AS quarter, genre,
           count(*) OVER (PARTITION BY date_trunc('quarter', added_at)) AS n_in_quarter
    FROM staged_titles WHERE added_at NOTNULL
), counts AS (
    SELECT year, quarter, genre_name, count(*) AS n_titles, count(*) / max(n_in_quarter) AS share
    FROM (SELECT *, unnest({sql.names("genre")}) AS genre_name FROM dated) GROUP BY 1, 2, 3
)
SELECT *, rank() OVER (PARTITION BY year, quarter ORDER BY n_titles DESC) AS genre_rank,
       coalesce(max(n_titles) OVER (
           PARTITION BY genre_name, quarter ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
       ), 0) AS n_year_before
FROM counts
"""


def genre_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share and rank of quarterly additions, with the prior year's count for that quarter."""
    return trends.genre_share_trend(staged_titles(spark, data_dir))


RELEASE_TO_CATALOG_LAG_SQL = """
SELECT year(added_at) AS added_year, type AS type_name, count(*) AS n_titles,
       count(*) FILTER (days < 0) AS n_before_release, avg(days) AS avg_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM (SELECT *, CAST(added_at - released_at AS DOUBLE) AS days FROM staged_titles)
WHERE days NOTNULL AND type NOTNULL GROUP BY 1, 2
"""


def release_to_catalog_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag in days between a title's release and its addition to the catalog."""
    return trends.release_to_catalog_lag(staged_titles(spark, data_dir))


SERIES_RUNNING_PER_YEAR_SQL = """
WITH texts AS (
    SELECT replace(trim(year, ' '), '–', '-') AS run FROM raw_titles WHERE type = 'series'
), runs AS (
    SELECT TRY_CAST(left(run, 4) AS BIGINT) AS first_year,
           CASE WHEN right(run, 1) <> '-' THEN TRY_CAST(right(run, 4) AS BIGINT) END AS last_year
    FROM texts WHERE regexp_full_match(run, '[0-9]{4}(-|-[0-9]{4})?')
)
SELECT year, count(*) AS n_running, count(*) FILTER (year = first_year) AS n_started,
       count(*) FILTER (year = last_year) AS n_ended
FROM (SELECT *, unnest(generate_series(first_year, coalesce(last_year, 2025))) AS year FROM runs) GROUP BY year
"""


def series_running_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series that ran, started and ended in each year. Series with no end year count through 2025."""
    return trends.series_running_per_year(
        raw_titles(spark, data_dir), through_year=2025
    )


def additions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's monthly additions per genre from trend and seasonality."""
    return trends.additions_forecast(staged_titles(spark, data_dir))
