"""Readers for the input tables in a data folder. Each table is a file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from titlemart import schema


def _read(
    spark: SparkSession, data_dir: str, table_name: str, table_schema: StructType
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(f"{data_dir}/{table_name}.parquet")


def raw_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, all-string catalog export. No schema is applied, so missing columns can be detected."""
    return spark.read.parquet(f"{data_dir}/raw_titles.parquet")


def staged_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed catalog that is loaded into the warehouse. ``record_id`` is unique."""
    return _read(spark, data_dir, "staged_titles", schema.STAGED_TITLES)


def title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of raw upserts and deletes. Rows with the same ``change_id`` are duplicates."""
    return _read(spark, data_dir, "title_changes", schema.TITLE_CHANGES)


def rating_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of polled scores. Rows with the same ``reading_id`` are duplicates."""
    return _read(spark, data_dir, "rating_readings", schema.RATING_READINGS)


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files delivered by suppliers, as one row per file with its full text."""
    return _read(spark, data_dir, "export_files", schema.EXPORT_FILES)


def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps each unique country spelling to its standard name and region."""
    return _read(spark, data_dir, "country_lookup", schema.COUNTRY_LOOKUP)
