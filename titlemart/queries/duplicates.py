"""Queries that find duplicate titles."""

from pyspark.sql import DataFrame, SparkSession

from titlemart.plans import duplicates
from titlemart.sources.tables import staged_titles

DUPLICATE_ID_REPORT_SQL = """
WITH ids AS (
    SELECT imdb_id, count(*) AS n_rows, count(DISTINCT version) AS n_versions,
           CAST(coalesce(sum(len(string_split(genre, ','))), 0) AS BIGINT) AS n_bridge_rows
    FROM (SELECT * EXCLUDE (record_id) FROM staged_titles) AS version
    WHERE imdb_id IS NOT NULL GROUP BY imdb_id
)
SELECT *, n_rows * n_bridge_rows AS n_matches FROM ids WHERE n_rows > 1
"""


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs and the fan-out each causes in joins to the genre bridge table."""
    return duplicates.find_duplicate_ids(staged_titles(spark, data_dir))


def duplicate_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate records of the same title, matching on shared IDs or on name and year."""
    return duplicates.group_duplicate_titles(staged_titles(spark, data_dir))
