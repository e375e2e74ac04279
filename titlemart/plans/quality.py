"""Data quality checks on a raw export before loading: column profiles, parse failures and row-level validation."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    exists,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from titlemart.functions.parsing import null_if_missing
from titlemart.operators.sizing import repartition_if_small
from titlemart.operators.tabular import create_local_table, with_column_once
from titlemart.plans.cleaning import PARSERS, clean_titles, cleaned, is_unparseable
from titlemart.schema import CONTENT_TYPES
from titlemart.session import run_concurrently
from titlemart.sources.store import Snapshot, Store

VALID_TABLE = "sound_titles"
QUARANTINE_TABLE = "quarantined_records"

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?[0-9]++\.[0-9]++ *+\z"


def _text_counts(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Return (column_name, text, n) counts with missing markers as null. Every column appears, even for empty input.

    Aggregating first means each distinct value is evaluated only once, however often it occurs.
    """
    unpivoted = repartition_if_small(raw.select(*columns)).unpivot(
        [], columns, "column_name", "text"
    )
    counts = unpivoted.groupBy("column_name", "text").agg(count("*").alias("n"))
    zero_counts = create_local_table(
        raw.sparkSession, [(name, None, 0) for name in columns], counts.schema.toDDL()
    )
    return counts.withColumn("text", null_if_missing("text")).unionByName(zero_counts)


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("n")).otherwise(0))


def profile_export(raw: DataFrame) -> DataFrame:
    """Profile each string column: missing and distinct counts, maximum length and inferred data type."""
    string_columns = [name for name, data_type in raw.dtypes if data_type == "string"]
    column_stats = (
        _text_counts(raw, string_columns)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            _count_where(isnull("text")).alias("n_missing"),
            count("text").alias("n_distinct"),
            F.max(length("text")).cast("bigint").alias("max_length"),
            _count_where(col("text").rlike(_INTEGER_PATTERN)).alias("n_whole"),
            _count_where(col("text").rlike(_DECIMAL_PATTERN)).alias("n_decimal"),
        )
    )
    inferred_type = """
        CASE WHEN n_distinct = 0 OR n_missing + n_whole + n_decimal < n_rows THEN 'string'
             WHEN n_decimal = 0 THEN 'bigint'
             ELSE 'double' END"""
    return column_stats.withColumn("inferred_type", expr(inferred_type))


def summarize_parse_failures(raw: DataFrame) -> DataFrame:
    """Count missing, parsed and unparseable values per parsed column, with the most frequent unparseable value."""
    is_parsed = coalesce(
        *(
            when(col("column_name") == name, isnotnull(parse("text")))
            for name, parse in PARSERS.items()
        )
    )
    parse_results = _text_counts(raw, list(PARSERS)).withColumn("parses", is_parsed)
    is_failure = isnotnull("text") & ~col("parses")
    return parse_results.groupBy("column_name").agg(
        _count_where(isnull("text")).alias("n_missing"),
        _count_where(col("parses")).alias("n_parsed"),
        _count_where(is_failure).alias("n_lost"),
        F.min(when(is_failure, struct(-col("n"), "text")))["text"].alias(
            "top_lost_text"
        ),
        F.max(when(is_failure, col("n")).otherwise(0)).alias("top_lost_count"),
    )


def _is_invalid_number(column: str, upper_bound: float = float("inf")) -> Column:
    value = coalesce(cleaned(column), lit(-1.0))
    return isnotnull(null_if_missing(column)) & ~value.between(0, upper_bound)


def _validation_rules() -> dict[str, tuple[str, Column]]:
    """Map each rule name to the column it checks and a predicate that is true when the rule is violated."""
    return {
        "missing_id": ("imdb_id", isnull(cleaned("imdb_id"))),
        "missing_title": ("title", isnull(cleaned("title"))),
        "unknown_type": (
            "type",
            isnotnull(cleaned("type")) & ~col("type").isin(*CONTENT_TYPES),
        ),
        "bad_added_at": ("added_at", is_unparseable("added_at")),
        "bad_votes": ("imdb_votes", _is_invalid_number("imdb_votes")),
        "bad_rating": ("imdb_rating", _is_invalid_number("imdb_rating", 10)),
        "bad_metascore": ("metascore", _is_invalid_number("metascore", 100)),
    }


def validate_export(raw: DataFrame, location: str) -> Snapshot:
    """Clean and publish valid records, and quarantine invalid ones unchanged with their ``broken_rules``.

    Nothing is published unless the row counts of the two tables reconcile with the input.
    """
    spark = raw.sparkSession
    rules = _validation_rules()
    validated = with_column_once(
        repartition_if_small(raw),
        "_breaks",
        array(*(is_violated for _, is_violated in rules.values())),
    )
    # The lambda also splits whole-stage codegen here. Fused with cleaning, the method is too large for the JVM to compile.
    is_invalid = exists("_breaks", lambda is_violated: is_violated)
    violations = (
        when(
            get("_breaks", i),
            struct(lit(rule).alias("rule"), null_if_missing(column).alias("raw_value")),
        )
        for i, (rule, (column, _)) in enumerate(rules.items())
    )
    quarantined = (
        validated.where(is_invalid)
        .withColumn("broken_rules", array_compact(array(*violations)))
        .drop("_breaks")
    )
    outputs = {
        VALID_TABLE: clean_titles(validated.where(~is_invalid)),
        QUARANTINE_TABLE: quarantined,
    }
    draft = Store(spark, location).draft()

    def write_and_count(name: str) -> int:
        return draft.replace(name, outputs[name]).count()

    n_input, *n_written = run_concurrently(
        spark, [raw.count, *(partial(write_and_count, name) for name in outputs)]
    )
    if sum(n_written) != n_input:
        raise RuntimeError(
            f"Stored {sum(n_written)} records of {n_input}; did the export change while it was read?"
        )
    return draft.publish()
