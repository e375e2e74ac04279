"""Test nearest-neighbour toxicity classification. All toxic words are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm import corpora
from titlemart.llm.block_max import BlockMaxIndex
from titlemart.llm.calibration import fit_platt_scaling
from titlemart.llm.tfidf import fit_vectorizer
from titlemart.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

_TOXIC_WORDS = ["Yuxqop!", "jexjex", "qyx,"]
_LABEL_COLUMNS = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            corpora.generate_text(n)
            + (f" {_TOXIC_WORDS[n % 3]}" if n % 5 == 0 else ""),
        )
        for n in range(100, 400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    edge_case_labels = [
        (None, 1),
        (101, None),
        (100, 0),
        (9999, 1),
        (1, 1),
        (5, 0),
        (5, 0),
    ]
    docs_df = corpora.documents(spark, rows + corpora.make_edge_case_rows())
    return fit_toxicity(
        docs_df, corpora.documents(spark, labels + edge_case_labels, _LABEL_COLUMNS)
    )


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_block_max_index_matches_brute_force(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 3, (600, 25)) * (rng.random((600, 25)) < 0.1)
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], 25, block_size=8)
    for query in matrix[:60]:
        similarities = (matrix @ query).round(9)
        expected = [
            i for i in np.argsort(-similarities, kind="stable")[:k] if similarities[i]
        ]
        actual, actual_similarities = index.nearest(
            np.flatnonzero(query), query[query > 0], k
        )
        assert list(actual) == expected and actual_similarities == pytest.approx(
            similarities[expected]
        )


def test_vectorizer_computes_tfidf_for_words_and_stems(spark):
    texts = ["Rude, rude words", "wordy", None]
    vectorizer = fit_vectorizer(
        corpora.documents(spark, enumerate(texts)), ["rude", "word*"]
    )
    lengths, terms, weights, norms, n_words = vectorizer.vectors(
        pa.array(texts).fill_null("")
    )
    raw_weights = np.array(
        [(1 + math.log(2)) * (1 + math.log(4 / 2)), 1 + math.log(4 / 3)]
    )
    assert (list(lengths), list(terms)) == ([2, 1, 0], [0, 1, 1])
    assert weights == pytest.approx([*raw_weights / np.linalg.norm(raw_weights), 1])
    assert norms == pytest.approx(
        [np.linalg.norm(raw_weights), raw_weights[1], 0]
    ) and list(n_words) == [3, 1, 0]


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    votes = rng.random(50_000)
    outcomes = rng.random(50_000) < 1 / (1 + np.exp(3 - 7 * votes))
    slopes, intercept = fit_platt_scaling(
        np.column_stack([votes, rng.random(50_000)]), outcomes
    )
    assert (*slopes, intercept) == pytest.approx((7, 0, -3), abs=0.2)


@pytest.mark.parametrize("outcomes", [[True], [True, True], [True, False]])
def test_platt_scaling_stays_finite_on_small_separable_samples(outcomes):
    features = np.outer(outcomes, [1.0, 2.0, 5.0])
    probabilities = fit_platt_scaling(features, np.array(outcomes)).probabilities(
        features
    )
    assert (
        list(probabilities > 0.5) == outcomes
        and 0.2 < probabilities.min() <= probabilities.max() < 0.8
    )


def test_distinguishes_isolated_toxic_word_in_long_text_from_abuse(spark):
    def make_text(n):
        if n % 10 == 0:
            return f"{corpora.generate_text(n, 20)} qyx qyx qyx"
        return (
            f"{corpora.generate_text(n, 400)} qyx"
            if n % 10 == 1
            else corpora.generate_text(n)
        )

    labels_df = corpora.documents(
        spark, [(n, int(n % 10 == 0)) for n in range(400)], _LABEL_COLUMNS
    )
    docs_df = corpora.documents(spark, [(n, make_text(n)) for n in range(500)])
    held_out_df = score_toxicity(
        docs_df.where("doc_id >= 400"), fit_toxicity(docs_df, labels_df)
    )
    assert_same_rows(
        held_out_df.where("score >= 0.5").select("doc_id"),
        [(n,) for n in range(400, 500, 10)],
    )
    with pytest.raises(ValueError, match="80 postings"):
        fit_toxicity(docs_df, labels_df, max_postings=79)


def test_large_toxic_vocabulary_is_not_truncated(spark):
    toxic_words = [f"q{n:03x}" for n in range(3000)]
    rng = np.random.default_rng(0)
    rows = [
        (
            n,
            (
                " ".join(rng.permutation(toxic_words))
                if n < 10
                else corpora.generate_text(n)
            ),
        )
        for n in range(100)
    ]
    labels_df = corpora.documents(
        spark, [(n, int(n < 10)) for n in range(100)], _LABEL_COLUMNS
    )
    assert (
        fit_toxicity(
            corpora.documents(spark, rows), labels_df
        ).vectorizer.vocabulary.to_pylist()
        == toxic_words
    )


def test_detects_toxic_word_at_end_of_long_text_with_evidence(spark, model):
    (scored_row,) = score_toxicity(
        corpora.documents(spark, [(1, corpora.generate_text(1, 50_000) + " JEXJEXES")]),
        model,
    ).collect()
    assert scored_row.score > 0.9
    assert [example.doc_id for example in scored_row.evidence] == list(
        range(100, 325, 15)
    )


def test_edge_case_rows_are_non_toxic_and_pass_through_unchanged(spark, model):
    docs_df = corpora.documents(spark, corpora.make_edge_case_rows())
    assert_same_rows(
        drop_toxic(
            docs_df.union(corpora.documents(spark, 2 * [(5, "you qyx")])), model
        ),
        docs_df,
    )
    assert (
        score_toxicity(docs_df, model)
        .where("score BETWEEN 0 AND 0.05 AND size(evidence) = 0")
        .count()
        == docs_df.count()
    )


@pytest.mark.parametrize("rows", [[], [(1, "qyx")]])
def test_scores_are_zero_without_training_labels(spark, rows):
    docs_df = corpora.documents(spark, rows)
    empty_model = fit_toxicity(docs_df, corpora.documents(spark, [], _LABEL_COLUMNS))
    assert_same_rows(
        score_toxicity(docs_df, empty_model), [(doc_id, 0.0, []) for doc_id, _ in rows]
    )
