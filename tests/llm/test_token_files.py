"""Test bit-packed token files for lossless round trips, random access and document ordering."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm import corpora
from titlemart.llm import packed_file, queries
from titlemart.llm.token_files import read_token_files, write_token_files


def _make_reference_encoder(name):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(name))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 31, 32])
def test_round_trip_and_random_access_across_bit_widths(bits):
    rng = np.random.default_rng(bits)
    token_ids = rng.integers(0, 2**bits, 70_001)
    lengths = np.array([3, 0, 40_000, 29_998])
    stream = pa.BufferOutputStream()
    writer = packed_file.PackedWriter(stream, bits)
    writer.add(pa.array([7]), lengths[:1], token_ids[:3])
    writer.add(pa.array([8, 9, None]), lengths[1:], token_ids[3:])
    writer.finish()
    data = stream.getvalue()

    reader = packed_file.PackedReader(pa.BufferReader(data))
    assert len(data) < len(token_ids) * bits / 8 + 200
    assert reader.doc_ids.to_pylist() == [7, 8, 9, None]
    assert [len(reader.document(index)) for index in range(4)] == list(lengths)
    for start, stop in [
        (0, len(token_ids)),
        (0, 0),
        (len(token_ids), len(token_ids)),
        *np.sort(rng.integers(0, len(token_ids), (20, 2))),
    ]:
        assert np.array_equal(reader.tokens(start, stop), token_ids[start:stop])


def test_bit_width_and_packed_layout():
    assert [
        packed_file.required_bit_width(max_id) for max_id in (0, 1, 255, 256, 49_407)
    ] == [1, 1, 8, 9, 16]
    assert packed_file.pack(np.array([0b101, 0b011, 0b110]), 3) == struct.pack(
        "<H", 0b110_011_101
    )


def test_rejects_out_of_range_ids_and_incomplete_files():
    with pytest.raises(ValueError, match="3 bits"):
        packed_file.pack(np.array([8]), 3)
    with pytest.raises(ValueError, match="not a finished"):
        packed_file.PackedReader(pa.BufferReader(bytes(100)))


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)],
)
def test_writes_edge_case_rows_in_order_and_ignores_orphan_files(
    spark, tmp_path, name, word_by_word
):
    rows = corpora.make_edge_case_rows()
    encode = _make_reference_encoder(name)
    output_dir = tmp_path / "my tokens"
    write_token_files(
        corpora.documents(spark, rows),
        str(output_dir),
        queries.get_tokenizer_path(name),
        2,
        word_by_word,
    )
    (output_dir / "tokens-000000-lost.bin").write_bytes(b"what a lost executor left")

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    assert_same_rows(
        [(row.doc_id, row.ids) for row in actual],
        [(doc_id, encode(text)) for doc_id, text in rows],
    )
    assert [row.doc_id for row in actual] == [
        -8,
        1,
        2,
        3,
        4,
        5,
        5,
        5,
        9,
        10,
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_measures_input_of_unknown_size_before_writing(spark, tmp_path):
    docs_df = spark.createDataFrame([(2, "two"), (1, "one")], "doc_id int, text string")
    manifest_df = write_token_files(
        docs_df, str(tmp_path), queries.get_tokenizer_path(queries.WORD_TOKENIZER), 2
    )
    assert_same_rows(
        manifest_df.select("first_doc_id", "start", "n_tokens"), [(1, 0, 2), (2, 2, 2)]
    )


def test_limits_arrow_batch_size_for_long_texts(spark, tmp_path, large_batches_fail):
    # Identical rows from a single partition are written to one file, regardless of core count.
    docs_df = spark.range(0, 80, numPartitions=1).selectExpr(
        "1L AS doc_id", "repeat('word ', 20000) AS text"
    )
    write_token_files(
        docs_df,
        str(tmp_path),
        queries.get_tokenizer_path(queries.WORD_TOKENIZER),
        2,
        word_by_word=True,
    )
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "64m"

    token_bytes = _make_reference_encoder(queries.WORD_TOKENIZER)("word " * 20_000)
    expected = [
        (1, index * len(token_bytes) // 4, len(token_bytes) // 4, token_bytes)
        for index in range(80)
    ]
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)


def test_empty_input_writes_no_token_files(spark, tmp_path):
    tokenizer_path = queries.get_tokenizer_path(queries.WORD_TOKENIZER)
    assert write_token_files(
        corpora.documents(spark, []), str(tmp_path), tokenizer_path, 2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_query_checksums_match_reference_encoder(spark, supplied_dir):
    docs = sorted(spark.read.parquet(f"{supplied_dir}/documents.parquet").collect())
    encoded = list(
        map(_make_reference_encoder(queries.WORD_TOKENIZER), (doc.text for doc in docs))
    )
    offsets = accumulate((len(ids) // 4 for ids in encoded), initial=0)
    expected = [
        (doc.doc_id, offset, len(ids) // 4, zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, encoded)
    ]
    assert_same_rows(queries.packed_token_files(spark, supplied_dir), expected)
