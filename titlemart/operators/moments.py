"""Means, standard deviations and covariances, and the scores derived from them.

Each summary is a single aggregate row. Its values are inlined as literals, so scoring requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_samp,
    expr,
    lit,
    struct,
    try_divide,
)

from titlemart.functions import ColumnOrName, as_column
from titlemart.functions.numeric import spread
from titlemart.operators.joins import lookup_join

_SINGULAR_EIGENVALUE = 1e-12


@dataclass(frozen=True)
class Scale:
    """A column's mean and sample standard deviation. ``deviation`` is None with fewer than two distinct values."""

    mean: float | None
    deviation: float | None

    def z(self, column: ColumnOrName) -> Column:
        """Return the z-score of ``column``, or null if ``deviation`` is None."""
        return (as_column(column) - lit(self.mean).cast("double")) / lit(
            self.deviation
        ).cast("double")


def _scale_agg(column: str) -> Column:
    return struct(avg(column), spread(column))


def compute_scales(df: DataFrame, columns: Sequence[str]) -> list[Scale]:
    """Compute the mean and standard deviation of each column in a single pass."""
    return [Scale(*moments) for moments in df.agg(*map(_scale_agg, columns)).first()]


def with_zscore(df: DataFrame, column: str, output_col: str = "z") -> DataFrame:
    """Add each row's z-score relative to the whole DataFrame."""
    (scale,) = compute_scales(df, [column])
    return df.withColumn(output_col, scale.z(column))


def with_group_zscore(
    df: DataFrame, group_cols: Sequence[str], column: str, output_col: str = "z"
) -> DataFrame:
    """Add each row's z-score within its group."""
    group_stats_df = df.groupBy(*group_cols).agg(
        avg(column).alias("_mean"), spread(column).alias("_deviation")
    )
    zscore = (col(column) - col("_mean")) / col("_deviation")
    return (
        lookup_join(df, group_stats_df, group_cols)
        .withColumn(output_col, zscore)
        .drop("_mean", "_deviation")
    )


def with_weighted_group_zscore(
    counts_df: DataFrame, group_cols: Sequence[str], column: str, output_col: str = "z"
) -> DataFrame:
    """Like ``with_group_zscore``, but for distinct values weighted by the frequency column ``n``."""
    means_df = counts_df.groupBy(*group_cols).agg(
        (F.sum(col(column) * col("n")) / F.sum("n")).alias("_mean")
    )
    centred_df = lookup_join(counts_df, means_df, group_cols).withColumn(
        "_gap", col(column) - col("_mean")
    )
    stddev = expr(
        "IF(count(*) > 1, sqrt(try_divide(sum(_gap * _gap * n), sum(n) - 1)), NULL) AS _deviation"
    )
    with_stddev_df = lookup_join(
        centred_df, centred_df.groupBy(*group_cols).agg(stddev), group_cols
    )
    return with_stddev_df.select(
        *counts_df.columns, try_divide("_gap", "_deviation").alias(output_col)
    )


@dataclass(frozen=True)
class JointMoments:
    """Row count, scales and correlation matrix of a set of columns. A constant column has an all-zero matrix row."""

    columns: Sequence[str]
    n_rows: int
    scales: Sequence[Scale]
    correlation: np.ndarray

    def are_independent(self, n_columns: int) -> bool:
        """Return whether the first ``n_columns`` columns are non-constant and linearly independent."""
        return bool(
            np.linalg.eigvalsh(self.correlation[:n_columns, :n_columns])[0]
            > _SINGULAR_EIGENVALUE
        )

    def mahalanobis_sq(self) -> Column:
        """Return each row's squared Mahalanobis distance from the mean, or null if the covariance is singular."""
        if not self.are_independent(len(self.columns)):
            return lit(None).cast("double")
        zscores = [scale.z(column) for scale, column in zip(self.scales, self.columns)]
        whitening_matrix = np.linalg.inv(np.linalg.cholesky(self.correlation)).tolist()
        whitened = (
            sum(z * weight for z, weight in zip(zscores[: i + 1], row))
            for i, row in enumerate(whitening_matrix)
        )
        return sum(component * component for component in whitened)

    def least_squares(self) -> tuple[list[float], float | None] | None:
        """Regress the last column on the others using ordinary least squares.

        Returns ``([intercept, *slopes], r_squared)``, or None if there is no unique solution.
        """
        *feature_scales, target_scale = self.scales
        if not self.are_independent(len(feature_scales)):
            return None
        target_correlations = self.correlation[:-1, -1]
        weights = np.linalg.solve(self.correlation[:-1, :-1], target_correlations)
        slopes = [
            float(weight) * (target_scale.deviation or 0.0) / scale.deviation
            for weight, scale in zip(weights, feature_scales)
        ]
        intercept = target_scale.mean - sum(
            slope * scale.mean for slope, scale in zip(slopes, feature_scales)
        )
        return [intercept, *slopes], (
            float(weights @ target_correlations) if target_scale.deviation else None
        )

    def principal_components(self) -> list[tuple[float, list[float]]]:
        """Return the correlation matrix's (eigenvalue, unit eigenvector) pairs, largest eigenvalue first.

        The result is empty if any column is constant. Each eigenvector's sign is normalized so that its first entry
        of greatest magnitude is positive.
        """
        if any(scale.deviation is None for scale in self.scales):
            return []
        eigenvalues, eigenvectors = np.linalg.eigh(self.correlation)
        components = (
            vector * np.sign(vector[np.argmax(np.abs(vector).round(12))])
            for vector in eigenvectors.T[::-1]
        )
        return [
            (max(float(value), 0.0), vector.tolist())
            for value, vector in zip(eigenvalues[::-1], components)
        ]


def compute_joint_moments(df: DataFrame, columns: Sequence[str]) -> JointMoments:
    """Compute the joint moments of ``columns`` in a single pass. The columns must not contain nulls."""
    pairs = list(combinations(range(len(columns)), 2))
    n_rows, moments, covariances = df.agg(
        count("*"),
        array(*map(_scale_agg, columns)),
        array(*(covar_samp(columns[i], columns[j]) for i, j in pairs)),
    ).first()
    scales = [Scale(*column_moments) for column_moments in moments]
    correlation = np.diag([1.0 if scale.deviation else 0.0 for scale in scales])
    for (i, j), covariance in zip(pairs, covariances):
        if scales[i].deviation and scales[j].deviation:
            correlation[i, j] = correlation[j, i] = (
                covariance / scales[i].deviation / scales[j].deviation
            )
    return JointMoments(columns, n_rows, scales, correlation)
