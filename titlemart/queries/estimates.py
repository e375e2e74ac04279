"""Approximate queries that trade a small, bounded error for much less shuffling."""

from pyspark.sql import DataFrame, SparkSession

from titlemart.plans import estimates
from titlemart.sources.scratch import scratch_path
from titlemart.sources.store import save_table
from titlemart.sources.tables import raw_titles, staged_titles


def approx_distinct_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a director sketch per genre and year, and estimate yearly and all-time distinct counts from them."""
    sketches = estimates.director_sketches(staged_titles(spark, data_dir))
    return estimates.estimate_distinct_directors(
        save_table(sketches, scratch_path(spark, "sketches"), "director_sketches")
    )


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of vote counts for each primary country."""
    return estimates.estimate_vote_quantiles(staged_titles(spark, data_dir))


def approx_busiest_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most credited directors and actors in the export, which are the hot keys during a load."""
    return estimates.find_most_credited_people(raw_titles(spark, data_dir))
