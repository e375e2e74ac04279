"""Queries that build, extend and inspect the stored star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from titlemart.operators.dimensions import Dimension, with_dimensions
from titlemart.plans import star, warehouse_audit
from titlemart.plans.cleaning import clean_titles
from titlemart.plans.reports import genre_type_matches
from titlemart.plans.warehouse import (
    WarehouseBuild,
    append_to_warehouse,
    build_warehouse,
)
from titlemart.queries import sql_parts as sql
from titlemart.session import run_concurrently
from titlemart.sources.scratch import scratch_path
from titlemart.sources.store import Store, save_table
from titlemart.sources.tables import raw_titles, staged_titles


def _member_counts_sql(dimension: Dimension, source_table: str) -> str:
    member_expr = {
        star.TYPE: "type",
        star.TIME: "added_at",
        star.COUNTRY: sql.MAIN_COUNTRY,
        star.GENRE: f"unnest({sql.items('genre')})",
    }[dimension]
    members_sql = f"(SELECT {member_expr} AS member FROM {source_table})"
    return f"(SELECT member, count(*) AS n FROM {members_sql} WHERE member NOTNULL GROUP BY 1)"


def _dimension_sql(dimension: Dimension) -> str:
    counts_sql = _member_counts_sql(dimension, "staged_titles")
    return f"SELECT rank() OVER (ORDER BY member) AS {dimension.key}, member AS {dimension.member} FROM {counts_sql}"


def _save_dimension(dimension: Dimension, titles: DataFrame) -> DataFrame:
    return save_table(
        dimension.build(titles),
        scratch_path(titles.sparkSession, "star"),
        dimension.table,
    )


DIM_TYPE_SQL = _dimension_sql(star.TYPE)


def dim_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the content type dimension without normalizing its values."""
    return _save_dimension(star.TYPE, staged_titles(spark, data_dir))


DIM_TIME_SQL = f"""
SELECT *, unnest(date_part(['year', 'month', 'day', 'quarter'], added_date)), strftime(added_date, '%B') AS month_name
FROM ({_dimension_sql(star.TIME)})
"""


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension, with one row per date on which titles were added."""
    return _save_dimension(star.TIME, staged_titles(spark, data_dir))


DIM_COUNTRY_SQL = _dimension_sql(star.COUNTRY)


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the country dimension from each title's main (first listed) country."""
    return _save_dimension(star.COUNTRY, staged_titles(spark, data_dir))


DIM_GENRE_SQL = _dimension_sql(star.GENRE)


def dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the genre dimension from the exploded genre lists."""
    return _save_dimension(star.GENRE, staged_titles(spark, data_dir))


BRIDGE_TITLE_GENRE_SQL = f"""
SELECT imdb_id, dense_rank() OVER (ORDER BY genre_name) AS genre_sk, genre_name
FROM (SELECT imdb_id, unnest({sql.items("genre")}) AS genre_name FROM staged_titles)
"""


def bridge_title_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the title-genre bridge table and return it joined to the genre names."""
    titles = staged_titles(spark, data_dir)
    draft = Store(spark, scratch_path(spark, "star")).draft()
    dimensions = {star.GENRE: draft.replace(star.GENRE.table, star.GENRE.build(titles))}
    draft.write(star.BRIDGE_TABLE, star.bridge_rows(titles, dimensions))
    return with_dimensions(draft.publish().read(star.BRIDGE_TABLE), dimensions)


FACT_TITLES_SQL = f"""
SELECT imdb_id, title,
       CASE WHEN type NOTNULL THEN dense_rank() OVER (ORDER BY type NULLS LAST) END AS type_sk,
       CASE WHEN added_at NOTNULL THEN dense_rank() OVER (ORDER BY added_at NULLS LAST) END AS time_sk,
       CASE WHEN country NOTNULL THEN dense_rank() OVER (ORDER BY {sql.MAIN_COUNTRY} NULLS LAST) END AS country_sk,
       year AS release_year, runtime_min, imdb_rating, metascore, imdb_votes, rated,
       type AS type_name, added_at AS added_date, {sql.MAIN_COUNTRY} AS country_name
FROM staged_titles
"""


def fact_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and return it left joined to its dimensions."""
    titles = staged_titles(spark, data_dir)
    draft = Store(spark, scratch_path(spark, "star")).draft()

    def write_dimension(dimension: Dimension) -> DataFrame:
        return draft.replace(dimension.table, dimension.build(titles)).select(
            dimension.key, dimension.member
        )

    dim_dfs = run_concurrently(
        spark,
        (partial(write_dimension, dimension) for dimension in star.FACT_DIMENSIONS),
    )
    dimensions = dict(zip(star.FACT_DIMENSIONS, dim_dfs))
    draft.write(star.FACT_TABLE, star.fact_rows(titles, dimensions))
    return with_dimensions(draft.publish().read(star.FACT_TABLE), dimensions, "left")


_TABLES_SQL = {
    star.STAGING_TABLE: "SELECT * EXCLUDE (record_id) FROM staged_titles",
    star.TYPE.table: DIM_TYPE_SQL,
    star.TIME.table: DIM_TIME_SQL,
    star.COUNTRY.table: DIM_COUNTRY_SQL,
    star.GENRE.table: DIM_GENRE_SQL,
    star.BRIDGE_TABLE: f"SELECT * EXCLUDE (genre_name) FROM ({BRIDGE_TITLE_GENRE_SQL})",
    star.FACT_TABLE: f"SELECT * EXCLUDE (type_name, added_date, country_name) FROM ({FACT_TITLES_SQL})",
}

BUILD_STAR_WAREHOUSE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, column_name, figures[1] AS n_rows, figures[1] - figures[2] AS n_null,
           figures[3] AS n_distinct
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM ({table_sql}))
    UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
    """ for name, table_sql in _TABLES_SQL.items())


def build_star_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven warehouse tables, read them back and profile every column."""
    root = scratch_path(spark, "warehouse")
    build_warehouse(staged_titles(spark, data_dir), root)
    return warehouse_audit.profile_warehouse(star.open_warehouse(spark, root))


def _row_counts_sql(source_table: str) -> str:
    dim_counts = ", ".join(
        f"(SELECT count(*) FROM {_member_counts_sql(dim, source_table)})"
        for dim in star.DIMENSIONS
    )
    bridge_count = "CAST(coalesce(sum(len(string_split(genre, ','))), 0) AS BIGINT)"
    return f"(SELECT [count(*), {dim_counts}, {bridge_count}, count(*)] FROM {source_table})"


REPLACE_WAREHOUSE_SQL = f"""
WITH export AS (SELECT {sql.CLEANED_COLUMNS} FROM raw_titles)
SELECT unnest({list(star.TABLES)}) AS table_name,
       unnest({_row_counts_sql("staged_titles")}) AS rows_before, unnest({_row_counts_sql("export")}) AS rows_after
"""


def replace_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the back catalog's warehouse in place from the new export and compare row counts per table."""
    root = scratch_path(spark, "warehouse")
    before = warehouse_audit.row_counts(
        build_warehouse(staged_titles(spark, data_dir), root), "rows_before"
    )
    build_warehouse(clean_titles(raw_titles(spark, data_dir)), root)
    return before.join(
        warehouse_audit.row_counts(star.open_warehouse(spark, root), "rows_after"),
        "table_name",
    )


RESUME_STOPPED_BUILD_SQL = f"""
SELECT genre_name, type AS type_name, count(*) AS n_matches
FROM staged_titles JOIN ({BRIDGE_TITLE_GENRE_SQL}) USING (imdb_id) GROUP BY 1, 2
"""


def resume_stopped_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a build after writing the dimensions, resume it, and count the joined rows by genre and type."""
    titles = staged_titles(spark, data_dir)
    root = scratch_path(spark, "warehouse")
    WarehouseBuild(titles, root, "back-catalog").store_dimensions()
    return genre_type_matches(build_warehouse(titles, root, "back-catalog"))


FLAT_VIEW = """
SELECT imdb_id, title, type_name, added_date, quarter, month_name, country_name, imdb_rating
FROM fact_titles JOIN dim_type USING (type_sk) JOIN dim_time USING (time_sk) JOIN dim_country USING (country_sk)
"""

QUERY_STORED_WAREHOUSE_SQL = f"""
SELECT imdb_id, title, type AS type_name, added_at AS added_date, quarter(added_at) AS quarter,
       strftime(added_at, '%B') AS month_name, {sql.MAIN_COUNTRY} AS country_name, imdb_rating
FROM staged_titles WHERE type NOTNULL AND added_at NOTNULL AND country NOTNULL
"""


def query_stored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen a stored warehouse and join the fact table to the type, date and country dimensions in SQL."""
    root = scratch_path(spark, "warehouse")
    build_warehouse(staged_titles(spark, data_dir), root)
    return star.open_warehouse(spark, root).sql(FLAT_VIEW)


WAREHOUSE_INTEGRITY_AUDIT_SQL = f"""
WITH bridge AS ({BRIDGE_TITLE_GENRE_SQL}), findings AS (
    SELECT count(*) - count(type) AS fact_no_type, count(*) - count(added_at) AS fact_no_time,
           count(*) - count(country) AS fact_no_country, count(*) - count(imdb_rating) AS fact_no_rating,
           (SELECT count(*) FROM staged_titles ANTI JOIN bridge USING (imdb_id)) AS fact_no_genre,
           (SELECT count(*) - count(imdb_id) FROM bridge) AS bridge_no_id,
           (SELECT count(*) - count(DISTINCT bridge) FROM bridge WHERE imdb_id NOTNULL) AS bridge_repeats,
           count(DISTINCT 1) FILTER ({sql.MAIN_COUNTRY} = '')
               + (SELECT count(DISTINCT genre_name) FROM bridge WHERE genre_name = '') AS empty_members,
           CAST(0 AS BIGINT) AS dangling_keys, CAST(0 AS BIGINT) AS repeated_keys
    FROM staged_titles
)
SELECT check_name, n_rows FROM findings UNPIVOT (n_rows FOR check_name IN (COLUMNS(*)))
"""


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a stored warehouse's key integrity and count the rows that its reports drop or double-count."""
    return warehouse_audit.audit(
        build_warehouse(
            staged_titles(spark, data_dir), scratch_path(spark, "warehouse")
        )
    )


APPEND_WITH_STABLE_KEYS_SQL = f"""
WITH both_loads AS (SELECT * EXCLUDE (record_id) FROM staged_titles UNION ALL SELECT {sql.CLEANED_COLUMNS} FROM raw_titles)
""" + " UNION ALL ".join(
    f"""
    SELECT '{dimension.table}' AS dimension, CAST(member AS VARCHAR) AS member, is_new, n_uses,
           CASE WHEN NOT is_new THEN key_after END AS key_before, key_after
    FROM (
        SELECT member, earlier.n ISNULL AS is_new, later.n AS n_uses,
               rank() OVER (ORDER BY earlier.n ISNULL, member) AS key_after
        FROM {_member_counts_sql(dimension, "both_loads")} AS later
        LEFT JOIN {_member_counts_sql(dimension, "staged_titles")} AS earlier USING (member)
    )
    """ for dimension in star.DIMENSIONS
)


def append_with_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new export to the back catalog's warehouse and compare surrogate keys before and after."""
    root = scratch_path(spark, "warehouse")
    before = build_warehouse(staged_titles(spark, data_dir), root)
    after = append_to_warehouse(
        clean_titles(raw_titles(spark, data_dir)), root, "new-export"
    )
    return warehouse_audit.compare_members(before, after)
