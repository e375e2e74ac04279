"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from titlemart.session import get_shuffle_partitions
from titlemart.sources.files import FileSystem, write_parquet

_application_folders: dict[str, str] = {}
_application_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    with _application_folders_lock:
        if parent not in _application_folders:
            folder = FileSystem(spark, parent).new_folder(parent, "titlemart")
            folder.remove_at_exit()
            _application_folders[parent] = folder.path
        return _application_folders[parent]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, cleaned up with the enclosing ``scratch_scope`` or else at application exit."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Use for jobs that persist their results elsewhere."""
    parent = _get_application_folder(spark)
    folder = FileSystem(spark, parent).new_folder(parent, "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back, to truncate lineage and give Spark accurate size statistics."""
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def bucketed(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield the rows as a table bucketed and sorted by ``key``, so joins on that key do not shuffle it.

    Spark keeps bucketing metadata only in its catalog, so the table is registered there for the duration of the block.
    """
    spark = rows.sparkSession
    table_name = f"titlemart_scratch_{uuid.uuid4().hex}"
    n_buckets = get_shuffle_partitions(spark)
    writer = rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    writer.saveAsTable(
        table_name, format="parquet", path=scratch_path(spark, "buckets")
    )
    try:
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
