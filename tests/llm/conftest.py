"""Fixtures for the corpus operators."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from titlemart.llm import arrays
from titlemart.session import settings


@pytest.fixture
def large_batches_fail(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Allow large Arrow batches in the session, but fail any task that receives over 5 MB of text in one batch."""
    original_text_runs = arrays.text_runs

    def size_checked_text_runs(texts: pa.Array) -> Iterator[slice]:
        if texts.nbytes > 5_000_000:
            raise MemoryError(f"A task was handed {texts.nbytes} bytes of text at once")
        return original_text_runs(texts)

    monkeypatch.setattr(arrays, "text_runs", size_checked_text_runs)
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        yield
