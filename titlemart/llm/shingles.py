"""Word shingles for each document, ordered by corpus-wide document frequency.

A corpus has roughly as many shingles as words, so shuffling one row per shingle would cost many times the input size.
Instead, shingles are shuffled as packed arrays in a single request/response round trip:

1. Each chunk of documents deduplicates its shingles and sends each one to the hash bucket that counts it.
2. Each bucket responds with the document frequencies of the shingles that occur in more than one document.
3. The responses are grouped with the chunk's document metadata (``roster``) and mapped back to its documents.

Even a hot shingle that occurs in a third of all documents is sent only once per chunk, and the texts are read only
once. A larger corpus has more buckets and therefore more, smaller messages, down to one shingle each. For that reason,
messages are built and read with vectorized column operations, never row by row.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from titlemart.llm import arrays
from titlemart.llm.frames import (
    ensure_file_backed,
    select_id_and_text,
    estimate_source_bytes,
    text_key,
)
from titlemart.operators.sizing import repartition_if_small
from titlemart.session import get_shuffle_partitions

DOC_METADATA_COLUMNS = "doc_id bigint, text_key binary, n_shingles bigint"

_DOC_METADATA_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("text_key", pa.binary()), ("n_shingles", pa.int64())]
)
# For each shingle, ``holders`` is its document's row index in the chunk or, if it occurs in several of the chunk's
# documents, the negated document count. The message with a ``roster`` is excluded from counting: it lists those
# repeated shingles once per document.
_MESSAGE_SCHEMA = pa.schema(
    [
        ("chunk", pa.int64()),
        ("bucket", pa.int64()),
        ("shingles", pa.binary()),
        ("holders", pa.binary()),
        ("totals", pa.binary()),
        ("roster", pa.list_(_DOC_METADATA_TYPE)),
    ]
)
_PACKED_DTYPES = {"shingles": np.int64, "holders": np.int16, "totals": np.float32}
_INPUT_BYTES_PER_BUCKET = 6 * 2**20


class SharedShingles(NamedTuple):
    """A chunk's documents and the shingles they share with any other document, sorted by row, then rarest first."""

    roster: pa.Table
    rows: np.ndarray
    shingles: np.ndarray
    totals: np.ndarray


def map_shared_shingles(
    docs: DataFrame,
    shingle_size: int,
    func: Callable[[SharedShingles], pa.Table],
    schema: str,
) -> DataFrame:
    """Compute shingle document frequencies and apply ``func`` to the ``SharedShingles`` of each chunk.

    A shingle is the 64-bit hash of ``shingle_size`` consecutive words after ASCII lowercasing. A shorter text yields
    one shingle, and a text without words yields none.
    """
    # File-backed input makes chunking deterministic across task retries.
    docs = ensure_file_backed(select_id_and_text(repartition_if_small(docs)))
    n_buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(estimate_source_bytes(docs) / _INPUT_BYTES_PER_BUCKET),
    )

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, chunk in enumerate(
            arrays.chunks(batches), start=TaskContext.get().partitionId() << 32
        ):
            yield from _build_count_requests(chunk, chunk_id, shingle_size, n_buckets)

    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    requests = docs.withColumn("text_key", text_key("text")).mapInArrow(
        emit_requests, message_schema
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _build_count_responses, message_schema
    )
    return responses.groupBy("chunk").applyInArrow(
        lambda messages: func(_assemble_shared_shingles(messages)), schema
    )


def _build_shingle_sets(texts: pa.StringArray, shingle_size: int) -> list[np.ndarray]:
    words = arrays.split_words(pc.ascii_lower(texts))
    n_windows = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    sorted_shingles = map(
        np.sort,
        np.split(
            words.window_hashes(shingle_size, n_windows), np.cumsum(n_windows)[:-1]
        ),
    )
    return [shingles[arrays.run_start_mask(shingles)] for shingles in sorted_shingles]


def _build_count_requests(
    chunk: pa.RecordBatch, chunk_id: int, shingle_size: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    shingle_sets = _build_shingle_sets(chunk["text"], shingle_size)
    sizes = [len(shingle_set) for shingle_set in shingle_sets]
    shingles = np.concatenate(shingle_sets)
    rows = np.arange(len(shingle_sets)).repeat(sizes)
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_repeated = counts[shingle_ids] > 1
    metadata = (
        chunk.select(["doc_id", "text_key"])
        .append_column("n_shingles", pa.array(sizes))
        .to_struct_array()
    )
    repeats = _pack_columns(
        is_repeated, [is_repeated.sum()], shingles=shingles, holders=rows
    )
    yield _build_message_batch(
        chunk=[chunk_id],
        bucket=[-1 - chunk_id],
        roster=arrays.to_list_array(metadata, [len(metadata)]),
        **repeats
    )

    unique_indices = np.empty(len(counts), np.int64)
    unique_indices[shingle_ids] = np.arange(len(shingles))
    # Preserve document order within each bucket so that ``holders`` compresses well.
    sort_keys = np.sort(shingles[unique_indices] % n_buckets << 32 | unique_indices)
    doc_refs = np.where(is_repeated, -counts[shingle_ids], rows)
    buckets, lengths = np.unique(sort_keys >> 32, return_counts=True)
    payload = _pack_columns(
        sort_keys & 0xFFFFFFFF, lengths, shingles=shingles, holders=doc_refs
    )
    yield _build_message_batch(
        chunk=np.full(len(buckets), chunk_id), bucket=buckets, **payload
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    if questions["roster"][0].is_valid:
        return questions
    shingles = _unpack_column(questions, "shingles")
    doc_refs = _unpack_column(questions, "holders")
    shingle_ids = np.unique(shingles, return_inverse=True)[1]
    doc_freqs = np.bincount(shingle_ids, np.maximum(-doc_refs, 1))[shingle_ids]
    shared_indices = np.flatnonzero(doc_freqs > 1)
    end_offsets = np.cumsum(
        pc.binary_length(questions["shingles"]).to_numpy() // shingles.itemsize
    )
    lengths = np.diff(np.searchsorted(shared_indices, end_offsets), prepend=0)
    payload = _pack_columns(
        shared_indices,
        lengths[lengths > 0],
        shingles=shingles,
        holders=doc_refs,
        totals=doc_freqs,
    )
    return pa.Table.from_batches(
        [
            _build_message_batch(
                chunk=questions["chunk"].to_numpy()[lengths > 0], **payload
            )
        ]
    )


def _assemble_shared_shingles(messages: pa.Table) -> SharedShingles:
    metadata_msg = messages.filter(messages["roster"].is_valid())
    responses = messages.filter(messages["roster"].is_null())
    shingles, doc_refs, doc_freqs = (
        _unpack_column(responses, name) for name in ("shingles", "holders", "totals")
    )
    shingle_order = np.argsort(shingles)
    repeat_indices = shingle_order[
        np.searchsorted(
            shingles[shingle_order], _unpack_column(metadata_msg, "shingles")
        )
    ]
    indices = np.concatenate([np.flatnonzero(doc_refs >= 0), repeat_indices])
    rows = np.concatenate(
        [doc_refs[doc_refs >= 0], _unpack_column(metadata_msg, "holders")]
    )
    order = np.lexsort((shingles[indices], doc_freqs[indices], rows))
    metadata = pa.Table.from_struct_array(metadata_msg["roster"][0].values)
    return SharedShingles(
        metadata, rows[order], shingles[indices[order]], doc_freqs[indices[order]]
    )


def _build_message_batch(**columns: Sequence) -> pa.RecordBatch:
    """Build a batch of messages from the given columns, filling missing columns with nulls."""
    null_columns = {
        field.name: pa.nulls(len(columns["chunk"]), field.type)
        for field in _MESSAGE_SCHEMA
    }
    return pa.record_batch(null_columns | columns, _MESSAGE_SCHEMA)


def _pack_columns(
    selection: np.ndarray, lengths: Sequence[int], **columns: np.ndarray
) -> dict[str, pa.BinaryArray]:
    """Pack the selected values of each column into binary payloads, with ``lengths`` values per message."""
    return {
        name: arrays.to_binary_array(
            values[selection].astype(_PACKED_DTYPES[name]), lengths
        )
        for name, values in columns.items()
    }


def _unpack_column(messages: pa.Table, name: str) -> np.ndarray:
    return arrays.numbers(messages[name].combine_chunks(), _PACKED_DTYPES[name])
