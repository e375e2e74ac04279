"""Data profiling and key integrity checks for a stored warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit, when, zeroifnull

from titlemart.operators.dimensions import Dimension
from titlemart.operators.tabular import require, create_local_table, union_all
from titlemart.plans.star import (
    BRIDGE_TABLE,
    COUNTRY,
    DIMENSIONS,
    FACT_TABLE,
    GENRE,
    TABLES,
    Warehouse,
)
from titlemart.session import run_concurrently

# Checks that indicate a corrupt warehouse. All other checks are informational.
FATAL_CHECKS = ("dangling_keys", "repeated_keys")

# SQL templates that encode each data type as a (text, number) pair, so one aggregation can count all columns.
_CELL_SQL_BY_TYPE = {
    "string": "{}, double(NULL)",
    "double": "string(NULL), {}",
    "bigint": "string(NULL), double({})",
    "date": "string(NULL), double(unix_date({}))",
}

# Columns whose cardinality grows with the catalog. Aggregated separately so the others can stay in memory.
_HIGH_CARDINALITY_COLUMNS = ("imdb_id", "title", "director")

_NULL_CHECKS = {
    "fact_no_type": "type_sk",
    "fact_no_time": "time_sk",
    "fact_no_country": "country_sk",
    "fact_no_rating": "imdb_rating",
}


class KeyIntegrityError(RuntimeError):
    """Raised when a warehouse has dangling foreign keys or duplicate dimension keys."""


def row_counts(warehouse: Warehouse, count_column: str = "n_rows") -> DataFrame:
    """Count the rows in each table."""
    return union_all(
        warehouse.table(name).agg(
            lit(name).alias("table_name"), count("*").alias(count_column)
        )
        for name in TABLES
    )


def profile_warehouse(warehouse: Warehouse) -> DataFrame:
    """Compute row, null and distinct counts for every column of every table."""
    tables = {name: warehouse.table(name) for name in TABLES}
    columns = [
        (name, column) for name, table in tables.items() for column in table.columns
    ]

    def unpivot_table(name: str, dtypes: list[tuple[str, str]]) -> DataFrame:
        args = [
            f"{columns.index((name, col))}, {_CELL_SQL_BY_TYPE[dtype].format(col)}"
            for col, dtype in dtypes
        ]
        return tables[name].selectExpr(
            f"stack({len(args)}, {', '.join(args)}) AS (column_no, text, number)"
        )

    def count_values(high_cardinality: bool) -> DataFrame:
        selected_dtypes = {
            name: [
                (col, dtype)
                for col, dtype in df.dtypes
                if (col in _HIGH_CARDINALITY_COLUMNS) == high_cardinality
            ]
            for name, df in tables.items()
        }
        unpivoted = union_all(
            unpivot_table(name, dtypes)
            for name, dtypes in selected_dtypes.items()
            if dtypes
        )
        return unpivoted.groupBy("column_no", "text", "number").count()

    counts = count_values(high_cardinality=False).unionByName(
        count_values(high_cardinality=True)
    )
    is_null = isnull("text") & isnull("number")
    column_stats = counts.groupBy("column_no").agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(is_null, F.col("count"))).alias("n_null"),
        count_if(~is_null).alias("n_distinct"),
    )
    column_lookup = create_local_table(
        column_stats.sparkSession,
        [(column_no, *column) for column_no, column in enumerate(columns)],
        "column_no int, table_name string, column_name string",
    )
    return (
        column_lookup.join(column_stats, "column_no", "left")
        .drop("column_no")
        .fillna(0)
    )


def count_key_references(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Count the fact rows (bridge rows for genres) that reference each dimension key, as ``n_uses``."""
    referencing_table = warehouse.table(BRIDGE_TABLE if dimension.many else FACT_TABLE)
    return (
        require(referencing_table, dimension.key)
        .groupBy(dimension.key)
        .agg(count("*").alias("n_uses"))
    )


def compare_members(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return each dimension member in ``after`` with its reference count and its surrogate key in both warehouses."""

    def compare_dimension(dimension: Dimension) -> DataFrame:
        old_keys = before.table(dimension.table).select(
            dimension.member, F.col(dimension.key).alias("key_before")
        )
        joined = after.table(dimension.table).join(old_keys, dimension.member, "left")
        return joined.join(
            count_key_references(after, dimension), dimension.key, "left"
        ).select(
            lit(dimension.table).alias("dimension"),
            F.col(dimension.member).cast("string").alias("member"),
            isnull("key_before").alias("is_new"),
            zeroifnull("n_uses").alias("n_uses"),
            "key_before",
            F.col(dimension.key).alias("key_after"),
        )

    return union_all(map(compare_dimension, DIMENSIONS))


def audit(warehouse: Warehouse) -> DataFrame:
    """Count the rows that reports drop or double-count. Raises ``KeyIntegrityError`` on dangling or duplicate keys."""
    spark = warehouse.spark
    summaries = [
        check(warehouse)
        for check in (
            _null_counts,
            _bridge_counts,
            _count_empty_members,
            _count_key_violations,
        )
    ]
    rows = run_concurrently(spark, (summary.first for summary in summaries))
    check_results = {
        name: n_rows or 0 for row in rows for name, n_rows in row.asDict().items()
    }
    violations = {
        name: check_results[name] for name in FATAL_CHECKS if check_results[name]
    }
    if violations:
        raise KeyIntegrityError(
            f"The warehouse at {warehouse.tables.store.root} has broken keys: {violations}"
        )
    return create_local_table(
        spark, check_results.items(), "check_name string, n_rows bigint"
    )


def _null_counts(warehouse: Warehouse) -> DataFrame:
    counts = (
        count_if(isnull(column)).alias(name) for name, column in _NULL_CHECKS.items()
    )
    return warehouse.table(FACT_TABLE).agg(*counts)


def _bridge_counts(warehouse: Warehouse) -> DataFrame:
    link_counts = (
        warehouse.table(BRIDGE_TABLE)
        .groupBy("imdb_id", GENRE.key)
        .agg(count("*").alias("n_links"))
    )
    fact_ids = warehouse.table(FACT_TABLE).select("imdb_id")
    counts_by_id = (
        link_counts.unionByName(fact_ids, allowMissingColumns=True)
        .groupBy("imdb_id")
        .agg(
            count("*").alias("n_rows"),
            F.sum("n_links").alias("n_links"),
            count("n_links").alias("n_genres"),
        )
    )
    return counts_by_id.selectExpr(
        "sum(n_rows - n_genres) FILTER (WHERE imdb_id IS NULL OR n_genres = 0) AS fact_no_genre",
        "sum(n_links) FILTER (WHERE imdb_id IS NULL) AS bridge_no_id",
        "sum(n_links - n_genres) FILTER (WHERE imdb_id IS NOT NULL) AS bridge_repeats",
    )


def _count_empty_members(warehouse: Warehouse) -> DataFrame:
    names = union_all(
        warehouse.table(dim.table).select(dim.member).toDF("name")
        for dim in (COUNTRY, GENRE)
    )
    return names.selectExpr("count_if(name = '') AS empty_members")


def _count_key_violations(warehouse: Warehouse) -> DataFrame:
    def count_references_and_members(dimension: Dimension) -> DataFrame:
        member_counts = (
            warehouse.table(dimension.table)
            .groupBy(dimension.key)
            .agg(count("*").alias("n_members"))
        )
        return (
            count_key_references(warehouse, dimension)
            .join(member_counts, dimension.key, "full")
            .drop(dimension.key)
        )

    return union_all(map(count_references_and_members, DIMENSIONS)).selectExpr(
        "sum(n_uses) FILTER (WHERE n_members IS NULL) AS dangling_keys",
        "sum(n_members) FILTER (WHERE n_members > 1) AS repeated_keys",
    )
