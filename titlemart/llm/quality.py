"""Document quality scoring with weak supervision.

Each rule votes good, votes bad or abstains. Its accuracy on good and bad documents is estimated without labels, from
the agreement between rules across the corpus (Dawid and Skene, 1979). Documents are then filtered on their posterior
probability of being good, so a single unreliable rule can't reject one, as it could if every rule had to pass.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, expr, lit, when

from titlemart.llm import arrays
from titlemart.llm.frames import select_id_and_text, stored
from titlemart.operators.sizing import repartition_if_small

STATISTICS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_lines": "lines that have a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_repeat_words": "words in five-word windows that the text has twice or more",
    "n_distinct_words": "different words",
    "n_commonest_word": "occurrences of the most frequent word",
    "n_doubled_words": "words that equal the one before",
    "n_letter_words": "words that have a letter",
    "n_upper_words": "words whose letters are all capitals",
    "n_noisy_words": "words that end in a run of marks such as !! or ***",
    "n_sentence_ends": "words that end in a single full stop, question mark or exclamation mark",
}

_NGRAM_SIZE = 5
# Fitting collects one count per vote combination, so at most 3 ** _MAX_RULES rows reach the driver.
_MAX_RULES = 12
# Prior pseudo-counts of correct and incorrect votes, per rule and document class.
_PRIOR_RIGHT, _PRIOR_WRONG = 1.5, 0.5
_TOLERANCE = 1e-8


class Rule(NamedTuple):
    """Two SQL predicates over ``STATISTICS``. ``bad`` takes precedence, and the rule abstains if neither matches."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad and 0 to abstain."""
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


RULES = (
    Rule("length", "n_words < 10", "n_words >= 50"),
    Rule(
        "word_length",
        "word_chars < 2.5 * n_words OR word_chars > 12 * n_words",
        "word_chars > 3.5 * n_words AND word_chars < 9 * n_words",
    ),
    Rule("symbols", "n_symbols > 0.2 * n_words", "n_symbols < 0.05 * n_words"),
    Rule(
        "letters", "n_letter_words < 0.7 * n_words", "n_letter_words > 0.85 * n_words"
    ),
    Rule("capitals", "n_upper_words > 0.5 * n_words", "n_upper_words < 0.15 * n_words"),
    Rule(
        "mark_runs", "n_noisy_words > 0.2 * n_words", "n_noisy_words < 0.05 * n_words"
    ),
    Rule(
        "sentences",
        "n_words >= 50 AND n_sentence_ends < 0.005 * n_words",
        "n_sentence_ends > 0.02 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines > 0.5 * n_lines", "n_dup_lines < 0.2 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.3 * n_words",
        "n_repeat_words < 0.1 * n_words",
    ),
    Rule(
        "doubled_words",
        "n_doubled_words > 0.2 * n_words",
        "n_doubled_words < 0.05 * n_words",
    ),
    Rule(
        "one_word",
        "n_words >= 20 AND n_commonest_word > 0.3 * n_words",
        "n_commonest_word < 0.15 * n_words",
    ),
    Rule(
        "variety",
        "n_words >= 20 AND n_distinct_words < 2 * sqrt(n_words)",
        "n_distinct_words > 4 * sqrt(n_words)",
    ),
)


class LabelModel(NamedTuple):
    """The class prior for good documents, and each rule's per-class accuracy when it does not abstain."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    def probability(self) -> Column:
        """Return the posterior probability that a row of ``text_statistics`` is a good document."""
        log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, acc_good, acc_bad in zip(
            self.rules, self.accuracy_on_good, self.accuracy_on_bad, strict=True
        ):
            log_likelihood_ratios = [
                math.log((1 - acc_good) / acc_bad),
                0.0,
                math.log(acc_good / (1 - acc_bad)),
            ]
            log_odds += lit(log_likelihood_ratios)[rule.vote() + 1]
        return 1 / (1 + exp(-log_odds))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``text_statistics``, ``failed_rules``, ``quality`` score from 0 to 1, and ``kept`` flag.

    A document is kept if its quality is at least ``threshold``. Documents without words score 0. Duplicate rows are
    preserved and each contributes to the fit; ids may be null. Empty input returns no rows. Other columns are ignored.
    """
    statistics = stored(text_statistics(docs))
    model = fit_label_model(statistics.where("n_words > 0"), rules)
    failed_rules = array_compact(
        array(*(when(rule.vote() < 0, rule.name) for rule in rules))
    )
    quality = when(col("n_words") > 0, model.probability()).otherwise(0.0)
    scored = statistics.withColumns({"failed_rules": failed_rules, "quality": quality})
    return scored.withColumn("kept", col("quality") >= threshold)


def fit_label_model(statistics: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies by expectation-maximisation, initially labelling documents with no bad votes as good.

    Documents with identical votes are equivalent to the model, so Spark aggregates a count per vote combination and
    the iterations run on those counts.
    """
    if not 1 <= len(rules) <= _MAX_RULES:
        raise ValueError(f"Give between 1 and {_MAX_RULES} rules")
    vote_counts = sorted(
        statistics.groupBy(array(*(rule.vote() for rule in rules))).count().collect()
    )
    votes = np.array([votes for votes, _ in vote_counts]).reshape(-1, len(rules))
    counts = np.array([count for _, count in vote_counts], float)
    is_positive, is_negative = votes > 0, votes < 0

    posterior = 1.0 - is_negative.any(axis=1)
    while True:
        prior = (counts @ posterior + 1) / (counts.sum() + 2)
        acc_good, acc_bad = _estimate_accuracies(
            counts * posterior, counts * (1 - posterior), is_positive, is_negative
        )
        joint_good = prior * np.exp(
            is_positive @ np.log(acc_good) + is_negative @ np.log1p(-acc_good)
        )
        joint_bad = (1 - prior) * np.exp(
            is_negative @ np.log(acc_bad) + is_positive @ np.log1p(-acc_bad)
        )
        prev_posterior = posterior
        posterior = joint_good / (joint_good + joint_bad)
        if counts @ np.abs(posterior - prev_posterior) <= _TOLERANCE * counts.sum():
            return LabelModel(rules, float(prior), acc_good.tolist(), acc_bad.tolist())


def _estimate_accuracies(
    n_good: np.ndarray,
    n_bad: np.ndarray,
    is_positive: np.ndarray,
    is_negative: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each rule's accuracy on good and on bad documents.

    A rule that performs worse than chance is treated as uninformative, which prevents label switching.
    """
    true_pos = n_good @ is_positive + _PRIOR_RIGHT
    false_neg = n_good @ is_negative + _PRIOR_WRONG
    false_pos = n_bad @ is_positive + _PRIOR_WRONG
    true_neg = n_bad @ is_negative + _PRIOR_RIGHT
    acc_good = true_pos / (true_pos + false_neg)
    acc_bad = true_neg / (false_pos + true_neg)
    positive_rate = (true_pos + false_pos) / (
        true_pos + false_neg + false_pos + true_neg
    )
    return np.maximum(acc_good, positive_rate), np.maximum(acc_bad, 1 - positive_rate)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTICS`` of each document's full text. Null text is treated as empty."""

    def compute_statistics(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches):
            words = arrays.split_words(chunk["text"])
            stats = (
                _word_counts(words)
                | _repetition_counts(words)
                | _line_counts(chunk["text"])
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"]} | {name: stats[name] for name in STATISTICS}
            )

    schema = ", ".join(f"{name} bigint" for name in ["doc_id", *STATISTICS])
    return select_id_and_text(repartition_if_small(docs)).mapInArrow(
        compute_statistics, schema
    )


def _word_counts(words: arrays.WordBatch) -> dict[str, np.ndarray]:
    def count_matching(pattern: str) -> np.ndarray:
        return words.total(pc.match_substring_regex(words.vocabulary, pattern))

    return {
        "n_words": words.lengths,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        "n_letter_words": count_matching(r"\pL"),
        "n_upper_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        "n_noisy_words": count_matching(r"[!?#*$%&|<>=~^]{2}$"),
        "n_sentence_ends": count_matching(r"""[^.!?][.!?。।؟]["'”’»)]?$"""),
    }


def _repetition_counts(words: arrays.WordBatch) -> dict[str, np.ndarray]:
    n_texts = len(words.lengths)
    row_word_keys = words.rows << 32 | words.ids
    distinct_keys, counts = np.unique(row_word_keys, return_counts=True)
    max_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_word_counts, distinct_keys >> 32, counts)
    return {
        "n_repeat_words": np.bincount(
            words.rows[_repeated_ngram_mask(words)], minlength=n_texts
        ),
        "n_distinct_words": np.bincount(distinct_keys >> 32, minlength=n_texts),
        "n_commonest_word": max_word_counts,
        "n_doubled_words": np.bincount(
            words.rows[~arrays.run_start_mask(row_word_keys)], minlength=n_texts
        ),
    }


def _repeated_ngram_mask(words: arrays.WordBatch) -> np.ndarray:
    n_windows = np.maximum(words.lengths - _NGRAM_SIZE + 1, 0)
    ngram_starts = arrays.concat_ranges(arrays.offsets(words.lengths)[:-1], n_windows)
    # Add the row index to each hash so that identical n-grams in different texts are counted separately.
    ngram_keys = words.window_hashes(_NGRAM_SIZE, n_windows) + words.rows[ngram_starts]
    _, ngram_ids, counts = np.unique(
        ngram_keys, return_inverse=True, return_counts=True
    )
    is_covered = np.zeros(len(words.ids), bool)
    is_covered[ngram_starts[counts[ngram_ids] > 1, None] + np.arange(_NGRAM_SIZE)] = (
        True
    )
    return is_covered


def _line_counts(texts: pa.StringArray) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    is_duplicate = ~arrays.run_start_mask(np.sort(rows << 32 | line_ids))
    return {
        "n_lines": np.bincount(rows, minlength=len(texts)),
        "n_dup_lines": np.bincount(rows[is_duplicate], minlength=len(texts)),
    }
