"""Exact quantiles and ranks, computed from value counts so that no task has to hold all of a group's values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, isnotnull, when

from titlemart.operators.running import order_groups, total


def value_counts(
    df: DataFrame, by: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Count each non-null value per group as ``n``. For pre-aggregated input, pass the count column as ``weight``."""
    count_expr = F.sum(weight) if weight else count("*")
    return (
        df.where(isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(count_expr.alias("n"))
    )


def with_cumulative_counts(
    counts: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Extend ``value_counts`` output with the number of rows in the group that have smaller and greater values."""
    return (
        order_groups(counts, by, [value_col])
        .before(n_smaller=total("n"))
        .after(n_greater=total("n"))
        .rows()
    )


def quantile(value_col: str, fraction: float) -> Column:
    """Return an aggregate expression for a quantile over ``with_cumulative_counts`` output.

    The value is linearly interpolated at the zero-based index ``fraction * (group size - 1)``.
    """
    index = expr("n_smaller + n + n_greater - 1") * fraction
    lower, upper = (
        F.max(when(col("n_smaller") <= round_fn(index), col(value_col)))
        for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * F.max(index - floor(index))


def centred_rank() -> Column:
    """Return a value's rank minus its group's mean rank, given ``with_cumulative_counts`` output.

    Tied values receive their average rank.
    """
    return expr("(n_smaller - n_greater) / 2")
