"""Batch queries that apply or audit the change and rating feeds."""

from pyspark.sql import DataFrame, SparkSession

from titlemart.plans import timelines
from titlemart.plans.changes import GenreTotals, StoredCatalog
from titlemart.plans.readings import POLLED_MEASURES, RatedCatalog
from titlemart.queries import sql_parts as sql
from titlemart.sources.scratch import scratch_path
from titlemart.sources.store import save_table
from titlemart.sources.tables import rating_readings, staged_titles, title_changes

UPSERT_TITLE_CHANGES_SQL = f"""
WITH latest AS (
    SELECT DISTINCT ON (imdb_id) * FROM title_changes WHERE {sql.HAS_ID} ORDER BY changed_at DESC, change_id DESC
)
SELECT * EXCLUDE (record_id), NULL AS change_id FROM staged_titles ANTI JOIN latest USING (imdb_id)
UNION ALL
SELECT {sql.CLEANED_COLUMNS}, change_id FROM latest WHERE change_kind <> 'delete'
"""


def upsert_title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog table, merge the change feed into it, and return its rows."""
    catalog = StoredCatalog(spark, scratch_path(spark, "catalog"))
    catalog.load(staged_titles(spark, data_dir))
    catalog.apply(title_changes(spark, data_dir))
    return catalog.titles()


REFRESH_GENRE_TOTALS_SQL = f"""
WITH months AS (
    SELECT list(DISTINCT CAST(date_trunc('month', arrived_at) AS DATE)) FROM title_changes
), latest AS (
    SELECT DISTINCT ON (batch_month, imdb_id) *
    FROM (SELECT *, unnest((FROM months)) AS batch_month FROM title_changes)
    WHERE {sql.HAS_ID} AND arrived_at < batch_month + INTERVAL 1 MONTH ORDER BY changed_at DESC, change_id DESC
), catalogs AS (
    SELECT batch_month, genre, imdb_rating
    FROM (SELECT *, unnest((FROM months)) AS batch_month FROM staged_titles)
    ANTI JOIN latest USING (batch_month, imdb_id)
    UNION ALL
    SELECT batch_month, {sql.null_if_missing("genre")}, {sql.number("imdb_rating")} FROM latest WHERE change_kind <> 'delete'
)
SELECT batch_month, genre_name, count(*) AS n_titles, avg(imdb_rating) AS avg_rating
FROM (SELECT *, unnest({sql.names("genre")}) AS genre_name FROM catalogs) WHERE imdb_rating NOTNULL GROUP BY 1, 2
"""


def refresh_genre_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the genre aggregates, apply changes in monthly batches, and return a snapshot for each month."""
    totals = GenreTotals(spark, scratch_path(spark, "genre-totals"))
    totals.load(staged_titles(spark, data_dir))
    totals.apply_by_arrival_month(title_changes(spark, data_dir))
    return totals.history()


REFRESH_TITLE_RATINGS_SQL = """
WITH latest AS (
    SELECT imdb_id, arg_max(imdb_rating, (read_at, reading_id)) AS rating,
           arg_max(imdb_votes, (read_at, reading_id)) AS votes, arg_max(metascore, (read_at, reading_id)) AS score,
           max(read_at) AS last_read_at
    FROM rating_readings GROUP BY imdb_id
)
SELECT record_id, imdb_id, coalesce(rating, imdb_rating) AS imdb_rating, coalesce(votes, imdb_votes) AS imdb_votes,
       coalesce(score, metascore) AS metascore, last_read_at
FROM staged_titles LEFT JOIN latest USING (imdb_id)
"""


def refresh_title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog table and update its scores from the latest readings, never overwriting a value with null."""
    catalog = RatedCatalog(spark, scratch_path(spark, "catalog"))
    catalog.load(staged_titles(spark, data_dir))
    catalog.refresh(rating_readings(spark, data_dir))
    return catalog.titles().select(
        "record_id", "imdb_id", *POLLED_MEASURES, "last_read_at"
    )


TITLE_HISTORY_SQL = f"""
WITH states AS (
    SELECT DISTINCT ON (imdb_id, changed_at) imdb_id, changed_at,
           CASE WHEN change_kind <> 'delete'
                THEN list_transform([title, type, rated, genre, country], lambda field: {sql.null_if_missing("field")})
           END AS state
    FROM title_changes WHERE {sql.HAS_ID} ORDER BY change_id DESC
), turns AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY imdb_id ORDER BY changed_at)
)
SELECT imdb_id, count(state) OVER by_time AS version_no, changed_at AS valid_from,
       lead(changed_at) OVER by_time AS valid_to,
       state[1] AS title, state[2] AS type, state[3] AS rated, state[4] AS genre, state[5] AS country
FROM turns WINDOW by_time AS (PARTITION BY imdb_id ORDER BY changed_at) QUALIFY state NOTNULL
"""


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each title's name, type, content rating, genres and countries."""
    history = timelines.title_history(title_changes(spark, data_dir))
    return save_table(history, scratch_path(spark, "history"), "title_history")


READINGS_WITH_TITLE_VERSION_SQL = f"""
SELECT DISTINCT ON (reading_id) reading_id, reading.imdb_id, read_at, change_id,
       CASE WHEN change_id ISNULL THEN 'unchanged' WHEN change_kind = 'delete' THEN 'removed'
            ELSE 'edited' END AS state,
       CASE WHEN state = 'edited' THEN {sql.null_if_missing("type")} END AS type,
       CASE WHEN state = 'edited' THEN {sql.null_if_missing("rated")} END AS rated
FROM rating_readings AS reading
LEFT JOIN (SELECT * FROM title_changes WHERE {sql.HAS_ID}) AS change
       ON change.imdb_id = reading.imdb_id AND changed_at <= read_at
ORDER BY changed_at DESC, change_id DESC
"""


def readings_with_title_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to the change feed to get the title's type and content rating at ``read_at``."""
    return timelines.readings_with_title_version(
        rating_readings(spark, data_dir), title_changes(spark, data_dir)
    )


FEED_LATENESS_AUDIT_SQL = """
WITH readings AS (
    SELECT *, count(*) AS n_rows, epoch_us(arrived_at) - epoch_us(read_at) AS delay FROM rating_readings GROUP BY ALL
), arrivals AS (
    SELECT *, max(read_at) OVER (
        PARTITION BY imdb_id ORDER BY arrived_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    ) AS newest_seen
    FROM readings
)
SELECT CAST(arrived_at AS DATE) AS arrival_date, count(*) AS n_readings, CAST(sum(n_rows - 1) AS BIGINT) AS n_copies,
       count(*) FILTER (delay > 3600000000) AS n_late, max(delay) / 1000000 AS max_delay_seconds,
       count(*) FILTER (imdb_id NOTNULL AND newest_seen > read_at) AS n_overtaken
FROM arrivals GROUP BY 1
"""


def feed_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, late and out-of-order readings in the rating feed by arrival date."""
    return timelines.lateness_by_day(rating_readings(spark, data_dir))
