"""Skew-tolerant running aggregates over ordered groups of any size.

A window function processes each group in a single task. To avoid this, rows are first range-partitioned into evenly
sized slices, so a large group spans many of them. The window runs within each slice, and partial aggregates from
the group's other slices are joined in from a carry table with at most two rows per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from titlemart.functions import ColumnOrName
from titlemart.sources.scratch import materialize

_GROUP = "_group"
_SLICE = "_slice"
_UNSLICED = -1

Direction = Callable[[str], Column]


class RunningAggregate(NamedTuple):
    """An aggregate that can be reapplied to its partial results, with a function to merge two of them."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def total(column: ColumnOrName) -> RunningAggregate:
    """Return a running sum that is 0 for an empty window frame."""
    return RunningAggregate(
        column, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def greatest(column: ColumnOrName) -> RunningAggregate:
    """Return a running maximum, ignoring nulls. For structs that start with the sort columns, it picks the latest."""
    return RunningAggregate(column, F.max, F.greatest)


def least(column: ColumnOrName) -> RunningAggregate:
    """Return a running minimum, ignoring nulls."""
    return RunningAggregate(column, F.min, F.least)


class OrderedGroups(NamedTuple):
    """Rows grouped and ordered for running aggregates. Create instances with ``order_groups``."""

    sliced: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    split_groups: Sequence[int]

    def before(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add aggregates over the rows that precede each row in its group."""
        return self._replace(sliced=self._accumulate(aggregates, asc))

    def after(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add aggregates over the rows that follow each row in its group."""
        return self._replace(sliced=self._accumulate(aggregates, desc))

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows. Subsequent aggregates include only matching rows."""
        return self._replace(sliced=self.sliced.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with the aggregates added so far."""
        return self.sliced.drop(_GROUP, _SLICE)

    def _accumulate(
        self, aggregates: Mapping[str, RunningAggregate], direction: Direction
    ) -> DataFrame:
        df, carry_cols = self.sliced, dict.fromkeys(aggregates, lit(None))
        if self.split_groups:
            # Wrap the join key in a struct to make the comparison null-safe.
            df = df.withColumn("_key", struct(_GROUP, *self.by))
            df = df.join(
                broadcast(self._carries(df, aggregates, direction)),
                ["_key", _SLICE],
                "left",
            )
            carry_cols = {name: col(f"_carry.{name}") for name in aggregates}
        slice_window = _preceding_window(
            [_GROUP, _SLICE, *self.by], self.order, direction
        )
        result_cols = {
            name: agg.combine(
                agg.aggregate(agg.value).over(slice_window), carry_cols[name]
            )
            for name, agg in aggregates.items()
        }
        return df.withColumns(result_cols).drop("_key", "_carry")

    def _carries(
        self,
        df: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
        direction: Direction,
    ) -> DataFrame:
        """For each slice of a split group, compute the aggregates over the group's preceding slices."""
        split_rows = df.where(
            (col(_SLICE) != _UNSLICED) & col(_GROUP).isin(*self.split_groups)
        )
        partial_aggs = (
            agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
        )
        carry_window = _preceding_window(["_key"], [_SLICE], direction)
        carry = struct(
            *(
                agg.aggregate(name).over(carry_window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        return (
            split_rows.groupBy("_key", _SLICE)
            .agg(*partial_aggs)
            .select("_key", _SLICE, carry.alias("_carry"))
        )


def _preceding_window(
    by: Sequence[str], order_by: Sequence[str], direction: Direction
) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def order_groups(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    hot: Sequence[int] | None = None,
) -> OrderedGroups:
    """Prepare rows for running aggregates. ``order_by`` must be unique within a group; ``by`` may be empty.

    Slicing requires a shuffle and a materialized copy. If most groups are small, pass the result of
    ``find_hot_keys`` as ``hot`` to slice only the skewed groups.
    """
    df = df.withColumn(_GROUP, xxhash64(*by) if by else lit(0))
    unsliced = df.withColumn(_SLICE, lit(_UNSLICED))
    if hot is not None and not hot:
        return OrderedGroups(unsliced, by, order_by, [])
    is_sliced = lit(True) if hot is None else col(_GROUP).isin(*hot)
    partitioned = df.where(is_sliced).repartitionByRange(_GROUP, *by, *order_by)
    sliced = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
    return OrderedGroups(
        sliced.unionByName(unsliced.where(~is_sliced)),
        by,
        order_by,
        _find_boundary_groups(sliced),
    )


def _find_boundary_groups(sliced: DataFrame) -> list[int]:
    """Return the groups that may span a slice boundary: the leading group of every slice except the first."""
    if len(sliced.inputFiles()) == 1:
        return []
    first_groups = sorted(sliced.groupBy(_SLICE).agg(F.min(_GROUP)).collect())
    return sorted({group for _, group in first_groups[1:]})


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    join_key: str,
    row_order: Sequence[str],
    version_order: Sequence[str],
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Left join each row to the latest version of its key at or before the row's timestamp.

    ``row_order`` and ``version_order`` each name a timestamp column and a unique ID column. Ties between versions
    are resolved by the highest ID. Null keys never match. Both inputs are unioned into one sorted timeline, which
    avoids pairing each row with every version of its key.
    """

    def build_sort_columns(order_by: Sequence[str], is_row: bool) -> list[Column]:
        timestamp, unique_id = map(col, order_by)
        return [
            timestamp.alias("_time"),
            lit(is_row).alias("_is_row"),
            unique_id.alias("_id"),
        ]

    version = struct(
        *version_order,
        *(name for name in versions.columns if name not in (join_key, *version_order)),
    )
    timeline = df.select("*", *build_sort_columns(row_order, True)).unionByName(
        versions.where(isnotnull(join_key)).select(
            join_key,
            *build_sort_columns(version_order, False),
            version.alias("_version"),
        ),
        allowMissingColumns=True,
    )
    matched = order_groups(
        timeline, [join_key], ["_time", "_is_row", "_id"], hot
    ).before(_in_force=greatest("_version"))
    return matched.rows().where("_is_row").select(*df.columns, "_in_force.*")
