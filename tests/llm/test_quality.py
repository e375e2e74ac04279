"""Test text statistics against a Python reference and the label model against votes of known accuracy."""

import random
import re
from collections import Counter

import pytest

from tests.comparing import assert_same_rows
from tests.llm import corpora
from titlemart.llm import quality
from titlemart.operators.tabular import create_local_table


def _reference_statistics(text):
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        len(set(words)),
    )


def test_statistics_match_reference_on_edge_cases(spark):
    texts = [
        "a a a a a a",
        "a b c d e x a b c d e",
        "a b c d e",
        "x\n \n \nx\nx\r\n#1 <b>",
        "a b c d",
    ]
    rows = [*corpora.make_edge_case_rows(), *enumerate(texts, start=20)]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_distinct_words",
    ]
    scored_df = quality.score_quality(corpora.documents(spark, rows))
    assert_same_rows(
        scored_df.select("doc_id", *columns),
        [(doc_id, *_reference_statistics(text or "")) for doc_id, text in rows],
    )
    assert_same_rows(
        scored_df.where("n_words = 0").select("quality", "kept"), 4 * [(0.0, False)]
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    true_labels = [1 if rng.random() < 0.7 else -1 for _ in range(20_000)]
    votes = [
        [
            0 if rng.random() < 0.2 else label if rng.random() < accuracy else -label
            for accuracy in accuracies
        ]
        for label in true_labels
    ]
    rules = [quality.Rule(name, f"{name} < 0", f"{name} > 0") for name in "abcde"]
    model = quality.fit_label_model(
        create_local_table(spark, votes, "a int, b int, c int, d int, e int"), rules
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)

    cases_df = create_local_table(
        spark,
        [(1, 1, 0, -1, -1), (-1, -1, 0, 1, 1), 5 * (0,)],
        "a int, b int, c int, d int, e int",
    )
    good_prob, bad_prob, abstain_prob = (
        row[0] for row in cases_df.select(model.probability()).collect()
    )
    assert (
        good_prob > 0.9
        and bad_prob < 0.1
        and abstain_prob == pytest.approx(model.good_share)
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.score_quality(corpora.documents(spark, [])).isEmpty()
