"""Queries that backfill a streaming job from an archived feed and return its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from titlemart.operators.moments import compute_scales
from titlemart.queries import sql_parts as sql
from titlemart.sources.scratch import scratch_path
from titlemart.sources.store import Snapshot
from titlemart.sources.tables import (
    export_files,
    rating_readings,
    raw_titles,
    staged_titles,
    title_changes,
)
from titlemart.streaming import catalog, ratings
from titlemart.streaming.feeds import estimate_state_partitions, replay
from titlemart.streaming.sink import StreamJob

_DISTINCT_READINGS_SQL = "(SELECT DISTINCT * FROM rating_readings)"


def _backfill(
    archive: DataFrame,
    make_job: Callable[[DataFrame], StreamJob],
    arrival: str = "arrived_at",
) -> Snapshot:
    location = scratch_path(archive.sparkSession, "stream")
    return replay(
        archive,
        arrival,
        make_job,
        location,
        state_partitions=estimate_state_partitions(archive),
    )


STREAM_QUARTERLY_ADDITIONS_SQL = f"""
SELECT year(added_at) AS year, quarter(added_at) AS quarter, type AS type_name, count(*) AS n_titles
FROM (SELECT {sql.CLEANED_COLUMNS} FROM raw_titles) WHERE added_at NOTNULL AND type NOTNULL GROUP BY 1, 2, 3
"""


def stream_quarterly_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarterly additions report incrementally from a stream of raw records."""
    records = raw_titles(spark, data_dir).select("record_id", "type", "added_at")
    return _backfill(records, catalog.quarterly_additions, arrival="record_id").read(
        catalog.ADDITIONS_TABLE
    )


STREAM_CURRENT_TITLES_SQL = f"""
WITH latest AS (
    SELECT DISTINCT ON (imdb_id) *, count(DISTINCT change_id) OVER (PARTITION BY imdb_id) AS n_changes
    FROM title_changes WHERE {sql.HAS_ID} ORDER BY changed_at DESC, change_id DESC
)
SELECT imdb_id, change_id, changed_at, n_changes, title, type, added_at, imdb_rating, imdb_votes
FROM (SELECT change_id, changed_at, n_changes, {sql.CLEANED_COLUMNS} FROM latest WHERE change_kind <> 'delete')
"""


def stream_current_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and return the latest state of each changed title."""
    current = catalog.CURRENT_TITLES.read(
        _backfill(title_changes(spark, data_dir), catalog.current_titles)
    )
    return current.select(
        "imdb_id",
        "change_id",
        "changed_at",
        "n_changes",
        "title",
        "type",
        "added_at",
        "imdb_rating",
        "imdb_votes",
    )


def stream_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export files and return the cleaned records from each file's current delivery."""
    snapshot = _backfill(
        export_files(spark, data_dir), catalog.delivered_staging, arrival="delivered_at"
    )
    return catalog.DELIVERED_STAGING.read(snapshot).drop("file_name")


STREAM_DAILY_GENRE_RATINGS_SQL = f"""
SELECT CAST(read_at AS DATE) AS reading_date, genre_name, count(*) AS n_readings, count(DISTINCT imdb_id) AS n_titles,
       avg(imdb_rating) AS avg_rating
FROM {_DISTINCT_READINGS_SQL}
JOIN (SELECT DISTINCT imdb_id, unnest({sql.names("genre")}) AS genre_name FROM staged_titles) USING (imdb_id)
WHERE imdb_rating NOTNULL GROUP BY 1, 2
"""


def stream_daily_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the readings stream to the catalog's genres and compute the daily mean rating per genre."""
    with ratings.bucketed_genres(staged_titles(spark, data_dir)) as genres:
        snapshot = _backfill(
            rating_readings(spark, data_dir),
            partial(ratings.daily_genre_ratings, genres=genres),
        )
    return snapshot.read(ratings.DAILY_TABLE).drop("rating_sum")


STREAM_OUTLIER_ALERTS_SQL = f"""
WITH scored AS (
    SELECT *, (imdb_rating - (SELECT avg(imdb_rating) FROM staged_titles)) / (
        SELECT stddev_samp(imdb_rating) FROM staged_titles HAVING min(imdb_rating) < max(imdb_rating)
    ) AS z
    FROM {_DISTINCT_READINGS_SQL}
)
SELECT reading_id, imdb_id, read_at, imdb_rating, {sql.Z_SCORE} AS z_score, {sql.OUTLIER_CLASS} AS outlier_class
FROM scored WHERE outlier_class <> 'normal'
"""


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming outlier rating, based on the catalog's mean and standard deviation."""
    (baseline,) = compute_scales(staged_titles(spark, data_dir), ["imdb_rating"])
    snapshot = _backfill(
        rating_readings(spark, data_dir),
        partial(ratings.outlier_alerts, baseline=baseline),
    )
    return snapshot.read(ratings.ALERTS_TABLE)


STREAM_VOTE_MOMENTUM_SQL = f"""
SELECT imdb_id, period_start, count(*) AS n_readings,
       arg_max(imdb_votes, (read_at, reading_id)) - arg_min(imdb_votes, (read_at, reading_id)) AS vote_gain
FROM (SELECT *, CAST(read_at AS DATE) - unnest([0, 1, 2, 3, 4, 5, 6]) AS period_start FROM {_DISTINCT_READINGS_SQL})
WHERE imdb_id NOTNULL AND imdb_votes NOTNULL GROUP BY 1, 2 HAVING count(*) > 1
"""


def stream_vote_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's vote gain over seven-day sliding windows of the readings stream."""
    return ratings.VOTE_MOMENTUM.read(
        _backfill(rating_readings(spark, data_dir), ratings.vote_momentum)
    )


STREAM_HOURLY_RATINGS_CUTOFF_SQL = f"""
SELECT hour_start, count(*) FILTER (NOT is_late) AS n_on_time, count(*) FILTER (is_late) AS n_late,
       avg(imdb_rating) FILTER (NOT is_late) AS avg_rating
FROM (
    SELECT *, date_trunc('hour', read_at) AS hour_start, arrived_at > hour_start + INTERVAL 3 HOUR AS is_late
    FROM {_DISTINCT_READINGS_SQL}
)
GROUP BY hour_start
"""


def stream_hourly_ratings_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by hour, routing readings more than two hours late to a separate table."""
    snapshot = _backfill(rating_readings(spark, data_dir), ratings.hourly_ratings)
    return snapshot.read(ratings.HOURLY_TABLE).drop("n_rated", "rating_sum")
