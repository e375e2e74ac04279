"""Queries that clean, validate and profile the raw export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from titlemart.operators.sizing import repartition_if_small
from titlemart.plans import quality
from titlemart.plans.cleaning import run_cleaning
from titlemart.queries import sql_parts as sql
from titlemart.schema import STAGING, STAGING_COLUMNS
from titlemart.sources.csv_files import read_typed, write_csv
from titlemart.sources.scratch import scratch_path
from titlemart.sources.tables import raw_titles, staged_titles

CLEAN_CATALOG_EXPORT_SQL = f"SELECT {sql.CLEANED_COLUMNS} FROM raw_titles"


def clean_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw export and read back its CSV output."""
    report = run_cleaning(raw_titles(spark, data_dir), scratch_path(spark, "clean"))
    return read_typed(spark, report.folder, STAGING)


LOAD_CLEAN_CSV_SQL = "SELECT * EXCLUDE (record_id) FROM staged_titles"


def load_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the staged titles through CSV, preserving all values and types."""
    staging = repartition_if_small(
        staged_titles(spark, data_dir).select(*STAGING_COLUMNS)
    )
    return read_typed(spark, write_csv(staging, scratch_path(spark, "clean")), STAGING)


PROFILE_RAW_EXPORT_SQL = rf"""
WITH cells AS (
    SELECT column_name, {sql.null_if_missing("field")} AS text
    FROM raw_titles UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE (record_id))))
), figures AS (
    SELECT column_name, count(*) AS n_rows, count(*) - count(text) AS n_missing, count(DISTINCT text) AS n_distinct,
           max(length(text)) AS max_length,
           count(*) FILTER (regexp_full_match(text, ' *[+-]?[0-9]+ *')) AS n_whole,
           count(*) FILTER (regexp_full_match(text, ' *[+-]?[0-9]+\.[0-9]+ *')) AS n_decimal
    FROM cells GROUP BY column_name
)
SELECT *, CASE WHEN n_missing = n_rows THEN 'string' WHEN n_missing + n_whole = n_rows THEN 'bigint'
               WHEN n_missing + n_whole + n_decimal = n_rows THEN 'double' ELSE 'string' END AS inferred_type
FROM figures
"""


def profile_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values in each raw column and infer its data type."""
    return quality.profile_export(raw_titles(spark, data_dir))


PARSE_LOSS_REPORT_SQL = f"""
WITH cells AS (
    SELECT unnest(['year', 'released_at', 'added_at', 'runtime', 'metascore', 'imdb_rating', 'imdb_votes']) AS name,
           unnest([year, released_at, added_at, runtime, metascore, imdb_rating, imdb_votes]) AS field,
           unnest([{sql.YEAR} IS NULL, {sql.RELEASED_AT} IS NULL, {sql.ADDED_AT} IS NULL, {sql.RUNTIME} IS NULL,
                   {sql.number("metascore")} IS NULL, {sql.number("imdb_rating")} IS NULL,
                   {sql.VOTES} IS NULL]) AS is_null
    FROM raw_titles
), texts AS (
    SELECT name, {sql.null_if_missing("field")} AS text, is_null, count(*) AS n FROM cells GROUP BY 1, 2, 3
)
SELECT name AS column_name,
       CAST(coalesce(sum(n) FILTER (text IS NULL), 0) AS BIGINT) AS n_missing,
       CAST(coalesce(sum(n) FILTER (NOT is_null), 0) AS BIGINT) AS n_parsed,
       CAST(coalesce(sum(n) FILTER (is_null AND text IS NOT NULL), 0) AS BIGINT) AS n_lost,
       first(text ORDER BY n DESC, text) FILTER (is_null AND text IS NOT NULL) AS top_lost_text,
       coalesce(max(n) FILTER (is_null AND text IS NOT NULL), 0) AS top_lost_count
FROM texts GROUP BY name
"""


def parse_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's parse failure count and most frequent unparseable value."""
    return quality.summarize_parse_failures(raw_titles(spark, data_dir))


QUARANTINE_BAD_RECORDS_SQL = f"""
WITH fields AS (
    SELECT record_id,
           unnest(['missing_id', 'missing_title', 'unknown_type', 'bad_added_at', 'bad_votes', 'bad_rating',
                   'bad_metascore']) AS rule,
           unnest([imdb_id, title, type, added_at, imdb_votes, imdb_rating, metascore]) AS field,
           unnest([true, true, type IN ('movie', 'series', 'episode'), {sql.ADDED_AT} IS NOT NULL, {sql.VOTES} >= 0,
                   {sql.number("imdb_rating")} BETWEEN 0 AND 10,
                   {sql.number("metascore")} BETWEEN 0 AND 100]) AS is_good
    FROM raw_titles
)
SELECT record_id, rule, {sql.null_if_missing("field")} AS raw_value FROM fields
WHERE CASE WHEN raw_value IS NULL THEN rule LIKE 'missing%' ELSE is_good IS NOT true END
"""


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export into valid and quarantined records, and return one row per rule violation."""
    tables = quality.validate_export(
        raw_titles(spark, data_dir), scratch_path(spark, "validated")
    )
    return tables.read(quality.QUARANTINE_TABLE).select(
        "record_id", inline("broken_rules")
    )
