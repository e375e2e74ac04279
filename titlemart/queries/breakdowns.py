"""Queries that slice and rank the catalog."""

from pyspark.sql import DataFrame, SparkSession

from titlemart.plans import breakdowns
from titlemart.queries import sql_parts as sql
from titlemart.sources.tables import country_lookup, staged_titles

CATALOG_CUBE_SQL = f"""
SELECT CAST(grouping(type_name, country_name, decade) AS INTEGER) AS rolled_up, type_name, country_name, decade,
       count(*) AS n_titles, count(imdb_rating) AS n_rated, avg(imdb_rating) AS avg_rating,
       sum(imdb_votes) AS total_votes
FROM (SELECT *, type AS type_name, {sql.MAIN_COUNTRY} AS country_name, {sql.DECADE} AS decade FROM staged_titles)
GROUP BY CUBE (type_name, country_name, decade) HAVING count(*) > 0
"""


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measures over a cube of type, main country and decade, including all subtotals."""
    return breakdowns.catalog_cube(staged_titles(spark, data_dir))


WEIGHTED_GENRE_TOTALS_SQL = f"""
SELECT genre_name, count(*) AS n_titles, sum(weight) AS weighted_titles,
       sum(weight * coalesce(imdb_votes, 0)) AS weighted_votes,
       sum(weight * imdb_rating) / sum(weight) FILTER (imdb_rating NOTNULL) AS weighted_rating
FROM (SELECT *, unnest({sql.names("genre")}) AS genre_name, 1 / len({sql.names("genre")}) AS weight FROM staged_titles)
GROUP BY genre_name
"""


def weighted_genre_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre totals, allocating each title evenly across its genres to avoid double counting."""
    return breakdowns.weighted_genre_totals(staged_titles(spark, data_dir))


TOP_TITLES_PER_GENRE_SQL = f"""
SELECT genre_name, decade,
       row_number() OVER (
           PARTITION BY genre_name, decade ORDER BY imdb_rating DESC, imdb_votes DESC NULLS LAST, record_id
       ) AS position,
       record_id, title, imdb_rating, imdb_votes
FROM (SELECT *, unnest({sql.names("genre")}) AS genre_name, {sql.DECADE} AS decade FROM staged_titles)
WHERE imdb_rating NOTNULL AND decade NOTNULL QUALIFY position <= 10
"""


def top_titles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated titles per genre and decade."""
    return breakdowns.top_titles_per_genre(staged_titles(spark, data_dir))


WEIGHTED_RATING_RANK_SQL = f"""
WITH voted AS (SELECT * FROM staged_titles WHERE imdb_rating NOTNULL AND imdb_votes >= 0), weighed AS (
    SELECT record_id, {sql.to_millionths("imdb_votes")} AS votes, {sql.to_millionths("1000")} AS prior_votes,
           votes * {sql.to_millionths("imdb_rating")}
               + prior_votes * (SELECT {sql.to_millionths(sql.mean("imdb_rating", 2))} FROM voted) AS points
    FROM voted
)
SELECT *, rank() OVER (ORDER BY score DESC) AS catalog_rank
FROM (SELECT record_id, {sql.rounded_ratio("points", "votes + prior_votes", 4)} AS score FROM weighed)
"""


def weighted_rating_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the catalog by Bayesian average rating, which shrinks ratings with few votes toward the mean."""
    return breakdowns.weighted_rating_rank(staged_titles(spark, data_dir))


COPRODUCTION_PAIRS_SQL = f"""
WITH credits AS (
    SELECT *, count(*) OVER (PARTITION BY maker) AS n_made
    FROM (SELECT record_id, imdb_rating, unnest({sql.names("country")}) AS maker FROM staged_titles)
)
SELECT a.maker AS country_a, b.maker AS country_b, count(*) AS n_titles, avg(a.imdb_rating) AS avg_rating,
       count(*) / (max(a.n_made + b.n_made) - count(*)) AS overlap
FROM credits AS a JOIN credits AS b ON a.record_id = b.record_id AND a.maker < b.maker GROUP BY 1, 2
"""


def coproduction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize co-productions by country pair, using each title's full country list."""
    return breakdowns.coproduction_pairs(staged_titles(spark, data_dir))


RECODE_COUNTRIES_SQL = f"""
SELECT * FROM (SELECT record_id, {sql.MAIN_COUNTRY} AS spelling FROM staged_titles)
LEFT JOIN country_lookup USING (spelling)
"""


def recode_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each title's main country to its canonical name and region."""
    return breakdowns.recode_countries(
        staged_titles(spark, data_dir), country_lookup(spark, data_dir)
    )


AWARDS_BY_RATING_BAND_SQL = f"""
WITH counted AS (
    SELECT {sql.RATING_BAND} AS rating_band,
           list_transform(
               ['won ([0-9]+)', '([0-9]+) win', 'nominated for ([0-9]+)', '([0-9]+) nomination'],
               lambda pattern: coalesce(TRY_CAST(regexp_extract(lower(awards), pattern, 1) AS DOUBLE), 0)
           ) AS n
    FROM staged_titles WHERE imdb_rating NOTNULL
)
SELECT rating_band, count(*) AS n_titles, count(*) FILTER (n[1] + n[2] > 0) AS n_winners,
       avg(n[1] + n[2]) AS avg_wins, avg(n[3] + n[4]) AS avg_nominations
FROM counted GROUP BY rating_band
"""


def awards_by_rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse wins and nominations from the free-text awards column and aggregate them by rating band."""
    return breakdowns.awards_by_rating_band(staged_titles(spark, data_dir))


def genre_band_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from frequent genre combinations to rating bands."""
    return breakdowns.genre_band_rules(staged_titles(spark, data_dir))
