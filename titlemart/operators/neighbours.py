"""Exact k-nearest-neighbour search for every point in a low-dimensional space.

The space is partitioned into cells of bounded size. Each point first searches its own cell, which gives an upper bound
on the distance to its neighbours, and then searches only the other cells within that ``radius``.
"""

from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from titlemart.operators.joins import lookup_join
from titlemart.operators.ordering import first_k_per_group
from titlemart.operators.tabular import with_column_once
from titlemart.session import get_shuffle_partitions
from titlemart.sources.scratch import materialize

# Pad every search radius so that floating-point error can't exclude a neighbour.
_DISTANCE_TOLERANCE = 1e-9
_QUERY_BATCH_SIZE = 128
_QUERIES_PER_CELL_POINT = 2


def nearest_neighbours(
    points_df: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    k: int,
    cell_size: int = 2048,
) -> DataFrame:
    """Return each point's k nearest neighbours, excluding itself, as (id, position, neighbour, distance).

    Ties are broken by the smaller id. Ids must be unique integers, and features should be standardized.
    """
    if cell_size <= k:
        raise ValueError("A cell must have room for a point and its neighbours")
    points_df = points_df.select(col(id_col).cast("bigint").alias("id"), *feature_cols)
    # Among points with identical coordinates, only the first k + 1 can be a nearest neighbour.
    candidates_df = materialize(
        first_k_per_group(points_df, feature_cols, ["id"], k + 1, "copy_no")
    )
    candidate_pairs_df = _find_candidate_neighbours(
        candidates_df.drop("copy_no"), feature_cols, k, cell_size
    )
    nearest_df = first_k_per_group(
        candidate_pairs_df, ["id"], ["distance", "neighbour"], k
    )
    result_df = nearest_df.unionByName(
        _neighbours_of_excess_duplicates(points_df, candidates_df, feature_cols, k)
    )
    return result_df.select(
        col("id").alias(id_col), "position", "neighbour", "distance"
    )


def _neighbours_of_excess_duplicates(
    points_df: DataFrame, candidates_df: DataFrame, feature_cols: Sequence[str], k: int
) -> DataFrame:
    """For each duplicate excluded from the candidates, return the first k identical points as its neighbours."""
    cutoffs_df = candidates_df.where(col("copy_no") == k + 1).selectExpr(
        *feature_cols, "id AS last_candidate"
    )
    first_k_df = candidates_df.where(col("copy_no") <= k).selectExpr(
        *feature_cols, "id AS neighbour", "copy_no AS position"
    )
    duplicates_df = lookup_join(
        points_df,
        first_k_df.join(cutoffs_df, list(feature_cols)),
        feature_cols,
        "inner",
    ).where("id > last_candidate")
    return duplicates_df.select(
        "id", "neighbour", lit(0.0).alias("distance"), "position"
    )


def _find_candidate_neighbours(
    points_df: DataFrame, feature_cols: Sequence[str], k: int, cell_size: int
) -> DataFrame:
    """Return a superset of each point's k nearest neighbours as (id, neighbour, distance)."""
    assigned_df, splits_by_level = _split_into_cells(points_df, feature_cols, cell_size)
    search_cell = _make_cell_search(feature_cols, k)
    result_schema = (
        f"id bigint, {', '.join(f'{feature} double' for feature in feature_cols)}, cell bigint, radius double, "
        "found array<struct<neighbour: bigint, distance: double>>"
    )
    same_cell_df = materialize(
        _group_by_cell(assigned_df, "cell").applyInArrow(
            lambda cell: search_cell(cell, cell), result_schema
        )
    )

    queries_df = _assign_root_cell(
        same_cell_df.selectExpr("id", *feature_cols, "radius", "cell AS home")
    )
    for splits_df in splits_by_level:
        queries_df = materialize(
            _expand_to_child_cells(queries_df, splits_df, feature_cols)
        )
    queries_df, cell_points_df = _salt_cells(
        queries_df.where("cell <> home").drop("home"),
        same_cell_df,
        feature_cols,
        cell_size,
    )
    cross_cell_df = (
        _group_by_cell(queries_df, "cell")
        .cogroup(_group_by_cell(cell_points_df, "home"))
        .applyInArrow(search_cell, result_schema)
    )
    return same_cell_df.unionByName(cross_cell_df).select("id", inline("found"))


def _salt_cells(
    queries_df: DataFrame,
    cell_points_df: DataFrame,
    feature_cols: Sequence[str],
    cell_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt each cell's queries into groups of bounded size, and replicate the cell's points for each salt."""
    n_salts = ceil(F.count("*") / (_QUERIES_PER_CELL_POINT * cell_size)).alias(
        "n_parties"
    )
    salt_counts_df = materialize(queries_df.groupBy("cell").agg(n_salts))
    salted_cell_id = xxhash64("cell", pmod(xxhash64("id"), "n_parties"))
    salted_df = (
        lookup_join(queries_df, salt_counts_df, ["cell"])
        .withColumn("cell", salted_cell_id)
        .drop("n_parties")
    )
    all_salts = explode(sequence(lit(0), col("n_parties") - 1))
    replicated_df = lookup_join(
        cell_points_df, salt_counts_df, ["cell"], "inner"
    ).withColumn("party", all_salts)
    return salted_df, replicated_df.select(
        "id", *feature_cols, xxhash64("cell", "party")
    ).toDF("id", *feature_cols, "home")


def _assign_root_cell(df: DataFrame) -> DataFrame:
    """Assign every row to cell 0. A plain literal would turn the join with the first splits into a nested loop join."""
    return with_column_once(df, "cell", lit(0).cast("bigint"))


def _group_by_cell(df: DataFrame, cell_col: str) -> GroupedData:
    """Group by cell with a fixed partition count, so Spark doesn't coalesce small but compute-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), cell_col).groupBy(
        cell_col
    )


def _split_into_cells(
    points_df: DataFrame, feature_cols: Sequence[str], cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split cells at their mean until none exceeds ``cell_size``. Returns the assigned points and each level's splits.

    A point's initial ``radius`` is the diagonal of its last oversized cell, which is guaranteed to hold k other points.
    """
    assigned_df = _assign_root_cell(points_df).withColumn("radius", lit(np.inf))
    n_points = F.count("*")
    diagonal = sqrt(
        sum((F.max(feature) - F.min(feature)) ** 2 for feature in feature_cols)
    )
    split_points = [_split_point(feature) for feature in feature_cols]
    child_cell_id = xxhash64("cell", _child_cell_code(feature_cols, lit(0.0)))
    splits_by_level = []
    for level in count():
        # Split on just enough features to get child cells of about cell_size / 4, rotating their order at each level.
        split_exprs = (
            when(
                n_points > cell_size / 4 * 2 ** ((i + level) % len(feature_cols)),
                split_points[i],
            ).alias(f"cut_{feature}")
            for i, feature in enumerate(feature_cols)
        )
        cell_stats_df = assigned_df.groupBy("cell").agg(
            n_points.alias("n"), diagonal.alias("diagonal"), *split_exprs
        )
        splits_df = materialize(cell_stats_df.where(col("n") > cell_size).drop("n"))
        if splits_df.isEmpty():
            return assigned_df, splits_by_level
        splits_by_level.append(splits_df)
        updated_cols = {"cell": child_cell_id, "radius": least("radius", "diagonal")}
        assigned_df = materialize(
            lookup_join(assigned_df, splits_df, ["cell"])
            .withColumns(updated_cols)
            .select(*assigned_df.columns)
        )


def _split_point(feature: str) -> Column:
    """Return the mean as the split point, or the minimum if rounding would leave one side of the split empty."""
    return when(
        avg(feature) < F.max(feature), greatest(avg(feature), F.min(feature))
    ).otherwise(F.min(feature))


def _child_cell_code(feature_cols: Sequence[str], offset: Column) -> Column:
    """Encode the child cell of a point shifted by ``offset``: one bit per feature, set if above the split point."""
    return sum(
        when(col(feature) + offset > col(f"cut_{feature}"), 1 << i).otherwise(0)
        for i, feature in enumerate(feature_cols)
    )


def _expand_to_child_cells(
    queries_df: DataFrame, splits_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Explode each query into one row per child cell that intersects the bounding box of its search radius."""
    padded_radius = col("radius") + _DISTANCE_TOLERANCE
    corner_codes = {
        "low": _child_cell_code(feature_cols, -padded_radius),
        "high": _child_cell_code(feature_cols, padded_radius),
    }
    intersecting_codes = expr(
        "filter(sequence(low, high), code -> (code & low) = low AND (code | high) = high)"
    )
    expanded_df = (
        lookup_join(queries_df, splits_df, ["cell"])
        .withColumns(corner_codes)
        .withColumn("code", explode(intersecting_codes))
    )
    return expanded_df.withColumn("cell", xxhash64("cell", "code")).select(
        *queries_df.columns
    )


def _make_cell_search(
    feature_cols: Sequence[str], k: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that adds each query's candidate neighbours in a cell as ``found`` and tightens its radius.

    It is a closure, so executors don't need this package installed.
    """

    def compute_radius_mask(
        query_points: np.ndarray, cell_points: np.ndarray, radius: np.ndarray
    ) -> np.ndarray:
        """Tighten each query's radius in place to its k + 1 nearest points, and return a mask of points within it."""
        query_sq_norms = (query_points**2).sum(axis=1)
        # Squared distances minus the query's squared norm, which is constant within each row.
        partial_sq_distances = query_points @ (-2 * cell_points.T) + (
            cell_points**2
        ).sum(axis=1)
        if len(cell_points) > k:
            sq_radius_bound = np.maximum(
                np.partition(partial_sq_distances, k, axis=1)[:, k] + query_sq_norms, 0
            )
            np.minimum(
                radius, np.sqrt(sq_radius_bound + _DISTANCE_TOLERANCE), out=radius
            )
        return (
            partial_sq_distances
            <= (radius**2 + _DISTANCE_TOLERANCE - query_sq_norms)[:, None]
        )

    def search_cell(queries: pa.Table, cell: pa.Table) -> pa.Table:
        query_points, cell_points = (
            np.column_stack([table[feature] for feature in feature_cols])
            for table in (queries, cell)
        )
        query_ids = queries["id"].to_numpy()
        point_ids = cell["id"].to_numpy()
        radius = queries["radius"].to_numpy().copy()

        match_indices = [np.empty(0, dtype=np.int64)]
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            match_indices.append(
                start * len(point_ids)
                + np.flatnonzero(
                    compute_radius_mask(query_points[batch], cell_points, radius[batch])
                )
            )
        query_idx, point_idx = np.divmod(
            np.concatenate(match_indices), max(len(point_ids), 1)
        )
        is_not_self = query_ids[query_idx] != point_ids[point_idx]
        query_idx = query_idx[is_not_self]
        point_idx = point_idx[is_not_self]

        distances = np.sqrt(
            ((query_points[query_idx] - cell_points[point_idx]) ** 2).sum(axis=1)
        )
        neighbours = pa.ListArray.from_arrays(
            np.searchsorted(query_idx, np.arange(len(queries) + 1)).astype(np.int32),
            pa.StructArray.from_arrays(
                [point_ids[point_idx], distances], ["neighbour", "distance"]
            ),
        )
        return (
            queries.drop_columns("radius")
            .append_column("radius", pa.array(radius))
            .append_column("found", neighbours)
        )

    return search_cell
