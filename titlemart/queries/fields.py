"""Queries that show each record's input and output for a single transformation, to help trace a reported value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, quarter, year

from titlemart.functions import labels, periods, text
from titlemart.functions.numeric import round_to
from titlemart.operators.moments import with_zscore
from titlemart.plans import cleaning
from titlemart.plans.reports import with_rating_zscores
from titlemart.queries import sql_parts as sql
from titlemart.sources.tables import raw_titles, staged_titles

CLEAN_TITLES_SQL = f"SELECT record_id, {sql.CLEANED_COLUMNS} FROM raw_titles"


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned staging columns for each raw record without writing any output."""
    return cleaning.clean_titles(raw_titles(spark, data_dir), keep=["record_id"])


def _select_raw_and_parsed(raw: DataFrame, column: str, alias: str) -> DataFrame:
    return raw.select("record_id", column, cleaning.cleaned(column).alias(alias))


EXTRACT_RUNTIME_SQL = (
    f"SELECT record_id, runtime, {sql.RUNTIME} AS runtime_min FROM raw_titles"
)


def extract_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the number of minutes from each runtime string."""
    return _select_raw_and_parsed(raw_titles(spark, data_dir), "runtime", "runtime_min")


PARSE_ADDED_DATE_SQL = (
    f"SELECT record_id, added_at, {sql.ADDED_AT} AS added_date FROM raw_titles"
)


def parse_added_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``added_at`` strings such as "November 12, 2019" into dates."""
    return _select_raw_and_parsed(raw_titles(spark, data_dir), "added_at", "added_date")


PARSE_RELEASE_DATE_SQL = (
    f"SELECT record_id, released_at, {sql.RELEASED_AT} AS release_date FROM raw_titles"
)


def parse_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``released_at`` strings such as "31 Mar 1999" into dates."""
    return _select_raw_and_parsed(
        raw_titles(spark, data_dir), "released_at", "release_date"
    )


EXTRACT_START_YEAR_SQL = (
    f"SELECT record_id, year, {sql.YEAR} AS start_year FROM raw_titles"
)


def extract_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the start year from each year or year range."""
    return _select_raw_and_parsed(raw_titles(spark, data_dir), "year", "start_year")


PARSE_VOTES_SQL = f"SELECT record_id, imdb_votes, {sql.VOTES} AS votes FROM raw_titles"


def parse_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse vote counts that use commas as thousands separators."""
    return _select_raw_and_parsed(raw_titles(spark, data_dir), "imdb_votes", "votes")


FIRST_LIST_ITEM_SQL = (
    f"SELECT record_id, country, {sql.MAIN_COUNTRY} AS country_name FROM staged_titles"
)


def first_list_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first item of each country list as the primary country."""
    primary_country = text.first_item("country").alias("country_name")
    return staged_titles(spark, data_dir).select(
        "record_id", "country", primary_country
    )


TRIM_TOKEN_SQL = (
    f"SELECT record_id, title, {sql.trimmed('title')} AS trimmed FROM staged_titles"
)


def trim_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing Unicode spaces from each title."""
    return staged_titles(spark, data_dir).select(
        "record_id", "title", text.trim_spaces("title").alias("trimmed")
    )


TRUNCATE_LABEL_SQL = (
    f"SELECT record_id, title, {sql.TITLE_LABEL} AS label FROM staged_titles"
)


def truncate_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title with its truncated chart label."""
    return staged_titles(spark, data_dir).select(
        "record_id", "title", text.ellipsize("title").alias("label")
    )


DATE_PARTS_SQL = """
SELECT record_id, added_at, unnest(date_part(['year', 'month', 'day', 'quarter'], added_at)),
       strftime(added_at, '%B') AS month_name
FROM staged_titles
"""


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar attributes from each title's ``added_at`` date."""
    added_dates = staged_titles(spark, data_dir).select("record_id", "added_at")
    return added_dates.withColumns(periods.calendar_columns("added_at"))


PERIOD_LABEL_SQL = """
SELECT record_id, added_at, year(added_at) || ' Q' || quarter(added_at) AS period FROM staged_titles
"""


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each title with the quarter in which it was added."""
    period = periods.quarter_label(year("added_at"), quarter("added_at"))
    return staged_titles(spark, data_dir).select(
        "record_id", "added_at", period.alias("period")
    )


DECADE_BUCKET_SQL = f"SELECT record_id, year, {sql.DECADE} AS decade FROM staged_titles"


def decade_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's release decade."""
    return staged_titles(spark, data_dir).select(
        "record_id", "year", periods.bucket("year").alias("decade")
    )


ROUND_MEASURE_SQL = """
SELECT record_id, round(imdb_rating) + 0.0 AS whole_rating, round(imdb_votes / 1000, 1) + 0.0 AS thousand_votes,
       round(runtime_min / 60, 2) + 0.0 AS runtime_hours
FROM staged_titles
"""


def round_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each title's measures for display: rating in whole points, votes in thousands and runtime in hours."""
    return staged_titles(spark, data_dir).select(
        "record_id",
        round_to("imdb_rating", 0).alias("whole_rating"),
        round_to(col("imdb_votes") / 1000, 1).alias("thousand_votes"),
        round_to(col("runtime_min") / 60, 2).alias("runtime_hours"),
    )


MAGNITUDE_SIGN_SQL = """
SELECT record_id, abs(gap) AS magnitude, CASE WHEN gap < 0 THEN 'negative' WHEN gap >= 0 THEN 'non_negative' END
       AS direction
FROM (SELECT record_id, round(imdb_rating * 10 - metascore, 1) AS gap FROM staged_titles)
"""


def magnitude_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the magnitude and sign of each title's IMDb rating minus its Metascore, on a 100-point scale."""
    score_diff = round_to(col("imdb_rating") * 10 - col("metascore"), 1)
    diff_columns = {
        "magnitude": F.abs(score_diff),
        "direction": labels.direction(score_diff),
    }
    return (
        staged_titles(spark, data_dir)
        .withColumns(diff_columns)
        .select("record_id", *diff_columns)
    )


RATING_BAND_SQL = f"SELECT record_id, imdb_rating, {sql.RATING_BAND} AS rating_band FROM staged_titles"


def rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's rating band."""
    band = labels.rating_band("imdb_rating").alias("rating_band")
    return staged_titles(spark, data_dir).select("record_id", "imdb_rating", band)


ZSCORE_SQL = f"SELECT record_id, imdb_rating, round(z, 4) + 0.0 AS z_score FROM {sql.titles_with_z_score()}"


def zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating z-scores across all rated titles, rounded to four decimal places."""
    scored = with_zscore(
        staged_titles(spark, data_dir).where("imdb_rating IS NOT NULL"), "imdb_rating"
    )
    return scored.select("record_id", "imdb_rating", round_to("z", 4).alias("z_score"))


OUTLIER_CLASS_SQL = f"""
SELECT record_id, {sql.Z_SCORE} AS z_score, {sql.OUTLIER_CLASS} AS outlier_class FROM {sql.titles_with_z_score()}
"""


def outlier_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each rated title as high, low or normal by its z-score."""
    return with_rating_zscores(staged_titles(spark, data_dir)).select(
        "record_id", "z_score", "outlier_class"
    )


RECODE_VALUES_SQL = """
SELECT record_id, type,
       CASE type WHEN 'movie' THEN 'film' WHEN 'series' THEN 'television' WHEN 'episode' THEN 'television' END AS medium
FROM staged_titles
"""


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode each title's type as film or television; unmapped types become null."""
    medium = labels.recode(
        "type", {"movie": "film", "series": "television", "episode": "television"}
    )
    return staged_titles(spark, data_dir).select(
        "record_id", "type", medium.alias("medium")
    )
