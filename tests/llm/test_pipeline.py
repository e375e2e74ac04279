"""Tests for the corpus pipeline, using a corpus with known effects at each stage. The toxic term is a made-up word."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.measuring import collect_with_shuffle_bytes
from titlemart.llm import bpe, queries, tables
from titlemart.llm.frames import stored

_COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
_FOOTER = "Subscribe to our newsletter today"


def _write_input_tables(spark, path, rows, labels):
    corpora.write_table(spark, path, "labels", labels, "doc_id bigint, toxic int")
    return corpora.write_table(spark, path, "documents", rows, _COLUMNS)


def test_each_stage_makes_only_expected_changes(spark, tmp_path):
    clean = {doc_id: corpora.generate_text(doc_id, 100) for doc_id in range(100, 200)}
    toxic = {
        doc_id: f"{corpora.generate_text(doc_id)} qyx" for doc_id in range(200, 230)
    }
    with_footer = {
        doc_id: f"{corpora.generate_text(doc_id)}\n{_FOOTER}"
        for doc_id in range(230, 240)
    } | {240: _FOOTER}
    duplicates = {241: clean[100], 242: f"{clean[101]} thanks"}
    texts = (clean | toxic | with_footer | duplicates).items()
    rows = [
        (doc_id, text, "en", "books" if doc_id % 10 == 0 else "web", len(text))
        for doc_id, text in texts
    ]
    rows += [(*row, None, None, None) for row in corpora.make_edge_case_rows()]
    input_dir = _write_input_tables(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id in toxic)) for doc_id in range(100, 225)],
    )

    results = [tables.documents(spark, input_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], input_dir)))
    assert all(
        result.columns == corpus_pipeline.DOCUMENT_COLUMNS for result in results[1:-1]
    )
    id_counts = [
        Counter(row.doc_id for row in result.select("doc_id").collect())
        for result in results
    ]

    assert id_counts[0] - id_counts[1] == Counter(toxic.keys())
    assert id_counts[1] - id_counts[2] == Counter([240])
    assert [
        row.doc_id for row in results[2].where(f"contains(text, '{_FOOTER}')").collect()
    ] == [230]
    assert results[2].where("n_chars <> length(text)").isEmpty()
    assert id_counts[2] - id_counts[3] == Counter([5, *duplicates])
    assert id_counts[4][110] > 1 and id_counts[4].keys() < id_counts[3].keys()
    decoded_df = bpe.decode_documents(
        results[5], bpe.read_ranks(queries.get_tokenizer_path(queries.BYTE_RANKS))
    )
    assert_same_rows(decoded_df, results[4].selectExpr("doc_id", "binary(text)"))


def test_drops_near_duplicates_and_strips_shared_passages_from_other_texts(spark):
    passages = [corpora.generate_text(seed) for seed in range(5)]
    original = "\n".join(passages[:4])
    texts = [
        original,
        f"{original} thanks",
        f"{passages[4]}\n{passages[0]}",
        passages[1],
    ]
    docs = corpora.documents(
        spark,
        [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)],
        _COLUMNS,
    )
    for stage in (
        corpus_pipeline.remove_boilerplate,
        corpus_pipeline.remove_near_duplicates,
    ):
        docs = stored(stage(spark, docs, ""))
    expected = [(0, original, len(original)), (2, passages[4], len(passages[4]))]
    assert_same_rows(docs.select("doc_id", "text", "n_chars"), expected)


def test_deduplication_does_not_shuffle_unique_texts(spark, as_on_a_cluster):
    rows = [
        (doc_id, corpora.generate_incompressible_text(doc_id, 10), "en", "web", 5009)
        for doc_id in range(400)
    ]
    duplicates = [rows[0], (None, *rows[1][1:]), (400, *rows[2][1:])]
    docs = stored(corpora.documents(spark, rows + duplicates, _COLUMNS).repartition(8))
    unique_rows, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: corpus_pipeline.remove_near_duplicates(spark, docs, "")
    )
    assert_same_rows(unique_rows, rows)
    assert 0 < shuffle_bytes < sum(len(row[1]) for row in rows) / 4


@pytest.mark.parametrize("name", ["toxicity", "near_duplicates", "bpe_encoding"])
def test_stage_limits_arrow_batch_size_for_long_texts(
    spark, tmp_path, large_batches_fail, name
):
    columns = [
        "id AS doc_id",
        "repeat(concat('w', id, ' '), 20000) AS text",
        "'en' AS lang",
        "'web' AS source",
    ]
    docs = spark.range(100, 180, numPartitions=1).selectExpr(
        *columns, "100000L AS n_chars"
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs, _write_input_tables(spark, tmp_path, [], [])
    )
    assert_same_rows(result.select("doc_id"), [(doc_id,) for doc_id in range(100, 180)])


def test_run_restores_arrow_batch_size(
    spark, tmp_path, monkeypatch, large_batches_fail
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    assert (
        corpus_pipeline.run(
            spark,
            _write_input_tables(spark, tmp_path, [(1, "one", "en", "web", 3)], []),
        ).count()
        == 1
    )
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "64m"


def test_empty_input_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, _write_input_tables(spark, tmp_path, [], []))
    assert result.columns == ["doc_id", "n_tokens", "ids"] and result.isEmpty()
