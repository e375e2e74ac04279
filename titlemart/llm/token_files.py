"""Read and write a corpus as bit-packed token files, ordered by document id.

The output directory holds one ``packed_file``-format file per id range and a Parquet table, ``manifest``, that lists
them. Each task attempt writes to a unique file name and only the successful attempt is listed, so executor loss can
leave an orphaned file but cannot corrupt the corpus. The directory must be accessible to PyArrow from every
executor: a shared mount, HDFS, S3 or GCS.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from titlemart.llm import arrays
from titlemart.llm.frames import (
    SMALL_ARROW_BATCH_CONF,
    ensure_file_backed,
    select_id_and_text,
    estimate_source_bytes,
    stored,
)
from titlemart.llm.packed_file import PackedReader, PackedWriter, required_bit_width
from titlemart.operators import running
from titlemart.session import settings

_FILE_COLUMNS = "part bigint, file string, n_documents bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint"
_WORDS_PER_CALL = 256
_TOKENS_PER_READ = 2**20

EncodeFn = Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_token_id: int,
    word_by_word: bool = False,
    input_bytes_per_file: int = 128 * 2**20,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, write the files to a new directory and return the manifest.

    Set ``word_by_word`` if the tokenizer discards whitespace and tokenizes words independently. Each distinct word
    is then tokenized once per task, with identical output.

    A null or empty text produces only the EOS token, and texts are never truncated. Duplicate rows are preserved.
    Rows with the same id are ordered by text hash, and null ids sort last. Empty input produces no token files.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    output_dir = _qualify_path(spark, output_dir)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    bit_width = required_bit_width(
        max(eos_token_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            yield _write_file(
                chain([first], batches),
                output_dir,
                _make_encoder(tokenizer_json, word_by_word),
                eos_token_id,
                bit_width,
            )

    docs = ensure_file_backed(select_id_and_text(docs))
    n_files = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(estimate_source_bytes(docs) / input_bytes_per_file),
    )
    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    keyed_docs = docs.withColumns(
        {"tie": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_docs = keyed_docs.repartitionByRange(
        n_files, *sort_keys, "origin"
    ).sortWithinPartitions(*sort_keys)
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        file_stats = stored(
            sorted_docs.select("doc_id", "text").mapInArrow(
                write_partition, _FILE_COLUMNS
            )
        )
    manifest = (
        running.order_groups(file_stats, [], ["part"], hot=[])
        .before(start=running.total("n_tokens"))
        .rows()
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return one row per file with its partition index, name, counts, id range and starting token offset."""
    return spark.read.schema(f"{_FILE_COLUMNS}, start bigint").parquet(
        f"{corpus_dir}/manifest"
    )


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for each document, with token ids encoded as little-endian uint32.

    ``start`` is the document's global token offset across all files.
    """
    corpus_dir = _qualify_path(spark, corpus_dir)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(corpus_dir)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                yield from _documents(PackedReader(file), entry["start"])

    manifest = read_manifest(spark, corpus_dir)
    partitioned_manifest = manifest.repartitionByRange(max(1, manifest.count()), "part")
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _qualify_path(spark: SparkSession, directory: str) -> str:
    """Return a fully qualified URI so that Spark and PyArrow resolve the same location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(directory)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )


def _write_file(
    batches: Iterable[pa.RecordBatch],
    output_dir: str,
    encode: EncodeFn,
    eos_token_id: int,
    bit_width: int,
) -> pa.RecordBatch:
    """Write one partition's documents, then read the file back to build its manifest entry."""
    fs, root = FileSystem.from_uri(output_dir)
    fs.create_dir(root)
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.bin"
    with fs.open_output_stream(f"{root}/{file_name}") as stream:
        writer = PackedWriter(stream, bit_width)
        for chunk in arrays.chunks(batches):
            ids, lengths = encode(chunk["text"])
            writer.add(
                chunk["doc_id"],
                lengths + 1,
                np.insert(ids.astype(np.uint32), np.cumsum(lengths), eos_token_id),
            )
        writer.finish()
    with fs.open_input_file(f"{root}/{file_name}") as file:
        reader = PackedReader(file)
    return pa.record_batch(
        {
            "part": [partition_id],
            "file": [file_name],
            "n_documents": [len(reader.lengths)],
            "n_tokens": reader.starts[-1:],
            "first_doc_id": reader.doc_ids[:1],
            "last_doc_id": reader.doc_ids[-1:],
        }
    )


def _documents(reader: PackedReader, token_offset: int) -> Iterator[pa.RecordBatch]:
    for doc_slice in arrays.slice_by_size(reader.lengths, _TOKENS_PER_READ):
        ids = reader.tokens(
            reader.starts[doc_slice.start], reader.starts[doc_slice.stop]
        )
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[doc_slice],
                "start": token_offset + reader.starts[doc_slice],
                "n_tokens": reader.lengths[doc_slice],
                "ids": arrays.serialize_token_ids(ids, reader.lengths[doc_slice]),
            }
        )


def _make_encoder(tokenizer_json: str, word_by_word: bool) -> EncodeFn:
    """Build a function that encodes texts into concatenated token ids and per-text token counts."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not word_by_word:
        return partial(_encode_texts, tokenizer)
    cache = arrays.TokenCache(partial(_encode_words, tokenizer))
    return lambda texts: cache.encode(arrays.split_words(texts))


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        for text in texts.to_pylist()
    ]
    return np.concatenate(encoded), np.array([len(ids) for ids in encoded])


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Return each word's token ids. Words are encoded in batches, and offsets map the tokens back to their words."""
    ids, lengths = [], []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(" ".join(batch), add_special_tokens=False)
        word_starts = arrays.offsets([len(word) + 1 for word in batch])
        ids += encoding.ids
        lengths += np.diff(
            np.searchsorted(
                [token_start for token_start, _ in encoding.offsets], word_starts
            )
        ).tolist()
    return arrays.to_list_array(pa.array(ids, pa.int32()), lengths)
