"""Queries about directors and their collaboration graph."""

from pyspark.sql import DataFrame, SparkSession

from titlemart.plans import directors
from titlemart.queries import sql_parts as sql
from titlemart.sources.scratch import scratch_path
from titlemart.sources.tables import staged_titles

_CREDITS_SQL = (
    f"(SELECT *, unnest({sql.names('director')}) AS director_name FROM staged_titles)"
)

DIM_DIRECTOR_WITH_BRIDGE_SQL = f"""
SELECT record_id, director_name, dense_rank() OVER (ORDER BY director_name) AS director_sk,
       rank() OVER (
           PARTITION BY record_id ORDER BY list_position({sql.items("director")}, director_name)
       ) AS credit_order,
       1 / count(*) OVER (PARTITION BY record_id) AS weight
FROM {_CREDITS_SQL}
"""


def dim_director_with_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the director dimension and weighted bridge table, and return the bridge rows with director names."""
    tables = directors.store_director_tables(
        staged_titles(spark, data_dir), scratch_path(spark, "directors")
    )
    return directors.credits_with_names(tables)


DIRECTOR_TYPE_MATRIX_SQL = f"""
SELECT director_name, coalesce(avg(imdb_rating) FILTER (type = 'episode'), 0) AS episode,
       coalesce(avg(imdb_rating) FILTER (type = 'movie'), 0) AS movie,
       coalesce(avg(imdb_rating) FILTER (type = 'series'), 0) AS series
FROM {_CREDITS_SQL} WHERE imdb_rating NOTNULL AND type IN ('episode', 'movie', 'series') GROUP BY director_name
"""


def director_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's mean rating for episodes, movies and series."""
    return directors.director_type_matrix(staged_titles(spark, data_dir))


DIRECTOR_TRACK_RECORD_SQL = f"""
SELECT record_id, director_name, imdb_rating, count(*) OVER earlier AS n_earlier,
       avg(imdb_rating) OVER earlier AS earlier_avg_rating,
       CAST(year - max(year) OVER earlier AS BIGINT) AS years_since_last
FROM {_CREDITS_SQL} WHERE imdb_rating NOTNULL AND year NOTNULL
WINDOW earlier AS (PARTITION BY director_name ORDER BY year RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title with the count and mean rating of its director's earlier titles."""
    return directors.director_track_record(staged_titles(spark, data_dir))


def director_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each director's centrality in the graph of shared credits."""
    return directors.director_influence(staged_titles(spark, data_dir))


def director_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the graph of shared credits, as a proxy for studios."""
    return directors.director_communities(staged_titles(spark, data_dir))
