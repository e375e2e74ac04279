"""Measure Spark shuffle writes in tests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tests.comparing import collect_rows


def collect_with_shuffle_bytes(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    """Build and collect a DataFrame, returning its rows and the shuffle bytes written. Requires a local session."""
    sc = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    return collect_rows(build_df()), get_shuffle_write_bytes() - bytes_before
