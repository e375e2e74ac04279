"""Pairwise column correlations per group, computed from moments that can be pooled."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline, isnull, zeroifnull

from titlemart.operators.joins import lookup_join

_COLUMN_MOMENTS_SQL = "struct(avg({0}) AS mean, var_pop({0}) AS variance, min({0}) AS low, max({0}) AS high)"


def pair_moments(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the moments of every column pair, as a ``pairs`` array, for each group and null pattern.

    Rows with the same null pattern have the same complete pairs, so per-column moments can be reused across pairs.
    """
    pairs = list(combinations(columns, 2))
    moment_exprs = (
        f"{_COLUMN_MOMENTS_SQL.format(column)} AS {column}" for column in columns
    )
    covariance_exprs = (
        f"covar_pop({a}, {b}) AS covariance_{i}" for i, (a, b) in enumerate(pairs)
    )
    moments_df = df.groupBy(*group_cols, *map(isnull, columns)).agg(
        count("*").alias("n"), *map(expr, [*moment_exprs, *covariance_exprs])
    )
    pair_structs = (
        f"struct('{a}' AS a, '{b}' AS b, n, {a} AS x, {b} AS y, covariance_{i} AS covariance)"
        for i, (a, b) in enumerate(pairs)
    )
    return moments_df.selectExpr(
        *group_cols, f"array({', '.join(pair_structs)}) AS pairs"
    )


def pooled_correlations(moments_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pool the output of ``pair_moments`` into (a, b, n_pairs, correlation) rows for each group.

    The correlation is null if either column is constant or all null. Partial moments are centred on the pooled
    means before summing to avoid losing precision on large values.
    """
    pair_keys = [*group_cols, "a", "b"]
    partials_df = moments_df.select(*group_cols, inline("pairs")).withColumn(
        "n", expr("IF(covariance IS NULL, NULL, n)")
    )
    means_df = partials_df.groupBy(*pair_keys).agg(
        *(expr(f"sum(n * {side}.mean) / sum(n) AS {side}_mean") for side in "xy")
    )
    centred_df = lookup_join(partials_df, means_df, pair_keys).selectExpr(
        "*", "x.mean - x_mean AS dx", "y.mean - y_mean AS dy"
    )
    correlation_sql = """
        IF(min(x.low) FILTER (WHERE n > 0) < max(x.high) FILTER (WHERE n > 0)
               AND min(y.low) FILTER (WHERE n > 0) < max(y.high) FILTER (WHERE n > 0),
           try_divide(sum(n * (covariance + dx * dy)),
                      sqrt(sum(n * (x.variance + dx * dx)) * sum(n * (y.variance + dy * dy)))),
           NULL) AS correlation"""
    return centred_df.groupBy(*pair_keys).agg(
        zeroifnull(F.sum("n")).alias("n_pairs"), expr(correlation_sql)
    )
