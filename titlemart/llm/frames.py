"""Shared DataFrame helpers for the corpus operators."""

import json
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    inline,
    lit,
    md5,
    translate,
    unhex,
)
from pyspark.sql.types import ArrayType, StructType

from titlemart.functions import ColumnOrName
from titlemart.operators.sizing import with_file_size_stats
from titlemart.session import settings
from titlemart.sources.scratch import materialize

# Each Arrow batch sent to Python is held in several off-heap copies, and Spark's default limit is 64 MB. This limit
# is slightly below the ``arrays`` chunk size because a batch includes the row that pushes it over the limit.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4000000"}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared scratch directory and immediately clean up its shuffle files."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def ensure_file_backed(df: DataFrame) -> DataFrame:
    """Return the DataFrame as a plain file scan, materializing it if needed, so retried tasks read identical input."""
    scan = with_file_size_stats(df)
    return scan if scan.inputFiles() else stored(scan)


def estimate_source_bytes(scan: DataFrame) -> int:
    """Estimate the source size of an ``ensure_file_backed`` scan. Spark's projection estimate assumes short strings."""
    return int(
        str(
            scan._jdf.queryExecution()
            .optimizedPlan()
            .collectLeaves()
            .head()
            .stats()
            .sizeInBytes()
        )
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Build a small configuration table that is embedded in the query plan as a literal."""
    schema = StructType.fromDDL(schema_ddl)
    records = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(0, 1, numPartitions=1).select(
        inline(from_json(lit(records), ArrayType(schema)))
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_key(text: ColumnOrName) -> Column:
    """Return the text's 16-byte MD5 digest for use as a join key. Null is hashed as an empty string."""
    return unhex(md5(coalesce(text, lit(""))))
