"""Queries that each run a single pipeline step: a write, filter, join, aggregation or sort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from titlemart.functions.numeric import pearson, round_to
from titlemart.functions.periods import bucket
from titlemart.functions.text import first_item
from titlemart.operators import ordering, tabular
from titlemart.operators.dimensions import Dimension
from titlemart.plans import reports, star
from titlemart.plans.charts import FIRST_CHARTED_YEAR
from titlemart.plans.cleaning import clean_titles
from titlemart.plans.warehouse import build_warehouse
from titlemart.queries import sql_parts as sql
from titlemart.schema import CONTENT_TYPES, MEASURES, STAGING
from titlemart.sources.csv_files import read_typed, write_csv
from titlemart.sources.scratch import scratch_path
from titlemart.sources.store import save_table
from titlemart.sources.tables import raw_titles, staged_titles

CSV_SINK_SQL = f"SELECT {sql.CLEANED_COLUMNS} FROM raw_titles"


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned export to CSV and read it back with the staging schema."""
    location = scratch_path(spark, "clean")
    write_csv(clean_titles(raw_titles(spark, data_dir)), location)
    return read_typed(spark, location, STAGING)


CSV_SCAN_TYPED_SQL = "SELECT * EXCLUDE (record_id) FROM staged_titles"


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged titles to CSV and read them back with schema inference."""
    folder = write_csv(
        staged_titles(spark, data_dir).drop("record_id"), scratch_path(spark, "clean")
    )
    return read_typed(spark, folder)


TABLE_REPLACE_SQL = f"SELECT record_id, {sql.CLEANED_COLUMNS} FROM raw_titles"


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the back catalog as the staging table, overwrite it with the cleaned export, and return the table."""
    root = scratch_path(spark, "tables")
    save_table(staged_titles(spark, data_dir), root, star.STAGING_TABLE)
    return save_table(
        clean_titles(raw_titles(spark, data_dir), keep=["record_id"]),
        root,
        star.STAGING_TABLE,
    )


WAREHOUSE_SQL_SQL = f"""
SELECT genre_name, count(*) AS n_links, count(DISTINCT imdb_id) AS n_ids
FROM (SELECT imdb_id, unnest({sql.items("genre")}) AS genre_name FROM staged_titles) GROUP BY genre_name
"""


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bridge rows and distinct title IDs per genre with a SQL query on the stored warehouse."""
    query = """
        SELECT genre_name, count(*) AS n_links, count(DISTINCT imdb_id) AS n_ids
        FROM bridge_title_genre JOIN dim_genre USING (genre_sk) GROUP BY genre_name"""
    return build_warehouse(
        staged_titles(spark, data_dir), scratch_path(spark, "warehouse")
    ).sql(query)


LOAD_PROFILE_SQL = f"""
SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS data_type,
       (SELECT count(*) FROM raw_titles) AS n_rows, count(*) OVER () AS n_columns
FROM (DESCRIBE SELECT {sql.CLEANED_COLUMNS} FROM raw_titles)
"""


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and column types of the cleaned export."""
    return tabular.profile(clean_titles(raw_titles(spark, data_dir)))


FILTER_NOT_NULL_SQL = (
    "SELECT * FROM staged_titles WHERE runtime_min + imdb_rating + metascore NOTNULL"
)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles with a non-null runtime, rating and metascore, as used by the correlation report."""
    return tabular.require(
        staged_titles(spark, data_dir), "runtime_min", "imdb_rating", "metascore"
    )


FILTER_COMPARE_SQL = "SELECT * FROM staged_titles WHERE year >= 1940"


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles released in or after the first year of the decade chart."""
    return staged_titles(spark, data_dir).where(col("year") >= FIRST_CHARTED_YEAR)


JOIN_STAR_SQL = f"""
SELECT imdb_id, title, type AS type_name, {sql.MAIN_COUNTRY} AS country_name
FROM staged_titles WHERE type NOTNULL AND country NOTNULL
"""


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the fact table to the type and country dimensions, dropping rows that lack either key."""
    warehouse = build_warehouse(
        staged_titles(spark, data_dir), scratch_path(spark, "warehouse")
    )
    return warehouse.titles(star.TYPE, star.COUNTRY).select(
        "imdb_id", "title", "type_name", "country_name"
    )


JOIN_LOOKUP_SQL = f"""
SELECT *, CASE WHEN country_name NOTNULL THEN dense_rank() OVER (ORDER BY country_name NULLS LAST) END AS country_sk
FROM (SELECT record_id, {sql.MAIN_COUNTRY} AS country_name FROM staged_titles)
"""


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate key of each title's main country. Titles without a country get a null key."""
    titles = staged_titles(spark, data_dir)
    return star.COUNTRY.with_key(titles, star.COUNTRY.build(titles)).select(
        "record_id", "country_name", "country_sk"
    )


JOIN_BRIDGE_SQL = f"""
SELECT genre_name, count(*) AS n_titles, {sql.mean("imdb_rating", 2)} AS avg_rating
FROM staged_titles
JOIN (SELECT imdb_id, unnest({sql.items("genre")}) AS genre_name FROM staged_titles) USING (imdb_id)
WHERE imdb_rating NOTNULL GROUP BY genre_name
"""


def join_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join rated titles to the bridge table and return the row count and mean rating per genre."""
    genres = reports.genre_ratings(
        star.StagedStarSchema(staged_titles(spark, data_dir))
    )
    return genres.select("genre_name", "n_titles", "avg_rating")


EXPLODE_LIST_SQL = (
    f"SELECT record_id, unnest({sql.items('genre')}) AS genre_name FROM staged_titles"
)


def explode_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each title's genre list into one row per item."""
    return tabular.explode_list(
        staged_titles(spark, data_dir), "genre", "genre_name"
    ).select("record_id", "genre_name")


DISTINCT_VALUES_SQL = f"SELECT DISTINCT {sql.MAIN_COUNTRY} AS country_name FROM staged_titles WHERE country NOTNULL"


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct main countries."""
    return star.COUNTRY.members(staged_titles(spark, data_dir))


SURROGATE_KEY_SQL = """
SELECT rank() OVER (ORDER BY imdb_id) AS title_sk, imdb_id FROM staged_titles WHERE imdb_id NOTNULL GROUP BY imdb_id
"""


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to a high-cardinality dimension of title IDs."""
    return Dimension("dim_title", "title_sk", "imdb_id", source="imdb_id").build(
        staged_titles(spark, data_dir)
    )


GROUP_COUNT_SQL = f"SELECT type, rated, {sql.DECADE} AS decade, count(*) AS n_titles FROM staged_titles GROUP BY ALL"


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles by type, content rating and decade."""
    return tabular.summarize(
        staged_titles(spark, data_dir),
        ["type", "rated", bucket("year").alias("decade")],
    )


GROUP_AVG_SQL = f"""
SELECT rated, count(*) AS n_titles, {sql.mean("imdb_rating", 2)} AS avg_rating,
       {sql.mean("metascore", 1)} AS avg_metascore
FROM staged_titles GROUP BY rated
"""


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the IMDb rating and metascore by content rating, ignoring nulls in each column independently."""
    titles = staged_titles(spark, data_dir)
    return tabular.summarize(
        titles, ["rated"], avg_rating=("imdb_rating", 2), avg_metascore=("metascore", 1)
    )


PEARSON_CORR_SQL = f"""
SELECT {sql.correlation("imdb_votes", "imdb_rating")} AS imdb_votes,
       {sql.correlation("metascore", "imdb_rating")} AS metascore,
       {sql.correlation("runtime_min", "imdb_rating")} AS runtime_min, {sql.correlation("year", "imdb_rating")} AS year
FROM staged_titles
"""


def pearson_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of the rating with each other measure, using pairwise complete rows."""
    corrs = (
        round_to(pearson(name, "imdb_rating"), 4).alias(name)
        for name in MEASURES
        if name != "imdb_rating"
    )
    return staged_titles(spark, data_dir).agg(*corrs)


PIVOT_FILL_SQL = f"""
SELECT {sql.MAIN_COUNTRY} AS country_name, coalesce(avg(runtime_min) FILTER (type = 'episode'), 0) AS episode,
       coalesce(avg(runtime_min) FILTER (type = 'movie'), 0) AS movie,
       coalesce(avg(runtime_min) FILTER (type = 'series'), 0) AS series
FROM staged_titles GROUP BY 1
"""


def pivot_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean runtime by main country and type, filling nulls with zero."""
    titles = staged_titles(spark, data_dir).withColumn(
        "country_name", first_item("country")
    )
    return tabular.pivot_mean(
        titles, "country_name", "type", "runtime_min", CONTENT_TYPES
    )


UNPIVOT_METRICS_SQL = """
SELECT record_id, metric, value
FROM staged_titles UNPIVOT INCLUDE NULLS (value FOR metric IN (imdb_rating, imdb_votes, metascore, runtime_min, year))
"""


def unpivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each title's measures into (metric, value) rows, including nulls."""
    return staged_titles(spark, data_dir).unpivot(
        "record_id", list(MEASURES), "metric", "value"
    )


SORT_ROWS_SQL = "SELECT record_id, title, added_at FROM staged_titles ORDER BY added_at NULLS LAST, record_id"


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort titles by date added, with nulls last."""
    titles = staged_titles(spark, data_dir).select("record_id", "title", "added_at")
    return titles.orderBy(asc_nulls_last("added_at"), "record_id")


SORTED_POSITION_SQL = """
SELECT rank() OVER (ORDER BY added_at NULLS LAST, record_id) - 1 AS position, record_id, added_at FROM staged_titles
"""


def sorted_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each title a zero-based position, ordered by date added."""
    titles = staged_titles(spark, data_dir).select("record_id", "added_at")
    return ordering.with_position(titles, [asc_nulls_last("added_at"), "record_id"])


TOP_K_SQL = "SELECT record_id, title, imdb_votes FROM staged_titles ORDER BY 3 DESC NULLS LAST, 1 LIMIT 10"


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten titles with the most votes."""
    titles = staged_titles(spark, data_dir).select("record_id", "title", "imdb_votes")
    return ordering.top_k(titles, "imdb_votes", 10, ties=["record_id"])


PREVIEW_ROWS_SQL = f"SELECT record_id, {sql.CLEANED_COLUMNS} FROM raw_titles ORDER BY record_id LIMIT 3"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and return the first three records of the export."""
    return clean_titles(
        ordering.preview(raw_titles(spark, data_dir), ["record_id"]), keep=["record_id"]
    )
