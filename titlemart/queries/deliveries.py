"""Queries over the CSV files that suppliers deliver."""

from pyspark.sql import DataFrame, SparkSession

from titlemart.plans import deliveries
from titlemart.sources.scratch import scratch_path
from titlemart.sources.tables import export_files, raw_titles


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest records from all valid files, regardless of layout, and quarantine malformed files."""
    tables = deliveries.ingest_files(
        export_files(spark, data_dir), scratch_path(spark, "deliveries")
    )
    return tables.read(deliveries.RECORDS_TABLE)


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file can be loaded, its record count and whether it duplicates an earlier delivery."""
    return deliveries.audit_files(export_files(spark, data_dir))


def diff_deliveries_against_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify delivered titles as new, changed or unchanged relative to the current export."""
    return deliveries.diff_against_export(
        export_files(spark, data_dir), raw_titles(spark, data_dir)
    )
