"""DataFrame filtering, aggregation and reshaping."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from titlemart.functions import ColumnOrName
from titlemart.functions.numeric import rounded_mean
from titlemart.functions.text import distinct_items, list_items


def require(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, the filter is pushed down to the Parquet scan."""
    return reduce(lambda df, name: df.where(isnotnull(name)), columns, rows)


def with_column_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    After a plain ``withColumn``, Spark inlines the expression into every filter that references it. Wrapping it in
    a generator acts as an optimization barrier.
    """
    return rows.withColumn(name, explode(array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients. Reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def explode_list(
    rows: DataFrame, list_col: str, output_col: str, separator: str = ","
) -> DataFrame:
    """Explode a delimited string into trimmed items, keeping empty and duplicate items. Null input yields no rows."""
    return rows.withColumn(output_col, explode(list_items(list_col, separator)))


def explode_distinct(
    rows: DataFrame, list_col: str, output_col: str, separator: str = ","
) -> DataFrame:
    """Explode a delimited string into one row per distinct non-empty item."""
    return rows.withColumn(output_col, explode(distinct_items(list_col, separator)))


def summarize(
    rows: DataFrame, by: Sequence[ColumnOrName], **means: tuple[str, int]
) -> DataFrame:
    """Compute each group's row count as ``n_titles``, plus means specified as ``name=(column, decimal places)``."""
    mean_exprs = (
        rounded_mean(column, decimals).alias(name)
        for name, (column, decimals) in means.items()
    )
    return rows.groupBy(*by).agg(count("*").alias("n_titles"), *mean_exprs)


def pivot_mean(
    rows: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    categories: Sequence[str] | None = None,
    fill_value: float = 0.0,
    cell_type: str = "double",
) -> DataFrame:
    """Pivot to one row per index value and one column per category, averaging values and filling missing cells.

    If ``categories`` is omitted, Spark infers them, up to ``spark.sql.pivotMaxValues``.
    """
    pivoted = (
        rows.groupBy(index_col)
        .pivot(pivot_col, None if categories is None else list(categories))
        .agg(avg(value_col))
    )
    # Use positional names, since categories that differ only in case produce ambiguous column names.
    temp_names = [f"_cell_{i}" for i in range(1, len(pivoted.columns))]
    filled_cols = (
        coalesce(name, lit(fill_value)).cast(cell_type) for name in temp_names
    )
    return (
        pivoted.toDF(index_col, *temp_names)
        .select(index_col, *filled_cols)
        .toDF(*pivoted.columns)
    )


def unpivot_column_groups(
    summary: DataFrame, label_col: str, groups: Mapping[str, Sequence[ColumnOrName]]
) -> DataFrame:
    """Unpivot each named group of columns into its own row, with the group name in ``label_col``."""
    structs = (
        struct(lit(name).alias(label_col), *columns) for name, columns in groups.items()
    )
    return summary.select(inline(array(*structs)))


def profile(rows: DataFrame) -> DataFrame:
    """Return one row per column with its data type and the table's row and column counts."""
    column_groups = {
        name: [lit(data_type).alias("data_type"), "n_rows"]
        for name, data_type in rows.dtypes
    }
    column_profiles = unpivot_column_groups(
        rows.agg(count("*").alias("n_rows")), "column_name", column_groups
    )
    return column_profiles.withColumn(
        "n_columns", lit(len(rows.columns)).cast("bigint")
    )
