"""End-to-end pipeline from a raw export to reports and chart data."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from titlemart.plans.charts import publish_charts
from titlemart.plans.cleaning import CleaningReport, run_cleaning
from titlemart.plans.reports import publish_reports
from titlemart.plans.star import Warehouse
from titlemart.plans.warehouse import build_warehouse
from titlemart.schema import STAGING
from titlemart.sources.csv_files import read_typed
from titlemart.sources.store import Snapshot


class PipelineOutputs(NamedTuple):
    """The published output of each pipeline stage."""

    cleaning: CleaningReport
    warehouse: Warehouse
    reports: Snapshot
    charts: Snapshot


def run_all_stages(
    raw: DataFrame, output_dir: str, strict: bool = False
) -> PipelineOutputs:
    """Run all stages, writing to the ``clean``, ``warehouse``, ``reports`` and ``charts`` subdirectories.

    Each stage reads only published upstream output. If a stage fails, its error propagates and no later stage runs.
    """
    cleaning_report = run_cleaning(raw, f"{output_dir}/clean", strict)
    warehouse = build_warehouse(
        read_typed(raw.sparkSession, f"{output_dir}/clean", STAGING),
        f"{output_dir}/warehouse",
    )
    reports = publish_reports(warehouse, f"{output_dir}/reports")
    return PipelineOutputs(
        cleaning_report,
        warehouse,
        reports,
        publish_charts(warehouse, f"{output_dir}/charts", delivered=reports),
    )
