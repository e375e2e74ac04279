"""Term extraction and TF-IDF vectorization.

Terms are lowercased sequences of letters and digits. Each term longer than four characters also yields a stem: its
first four characters followed by ``*``. Stems let inflected forms match in any language.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from titlemart.llm import arrays
from titlemart.llm.frames import select_id_and_text

_STEM_LENGTH = 4


class TermCounts(NamedTuple):
    """Term frequencies sorted by text and term, plus each text's total word count.

    ``terms`` holds indices into the vocabulary.
    """

    vocabulary: pa.StringArray
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray


def count_terms(
    texts: pa.StringArray, vocabulary: pa.StringArray | None = None
) -> TermCounts:
    """Count the terms in each text, restricted to ``vocabulary`` if given. Texts must be non-null."""
    words = arrays.split_words(texts)
    tokens_by_word = pc.split_pattern_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+"
    )
    tokens = tokens_by_word.flatten()
    parent_ids = pc.list_parent_indices(tokens_by_word).to_numpy()
    lengths = pc.utf8_length(tokens).to_numpy()
    stems = pc.utf8_slice_codeunits(
        tokens.filter(lengths > _STEM_LENGTH), 0, _STEM_LENGTH
    )
    tokens = pa.concat_arrays(
        [tokens.filter(lengths > 0), pc.binary_join_element_wise(stems, "*", "")]
    )
    parent_ids = np.concatenate(
        [parent_ids[lengths > 0], parent_ids[lengths > _STEM_LENGTH]]
    )

    vocabulary = pc.unique(tokens) if vocabulary is None else vocabulary
    term_ids = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
    parent_ids = parent_ids[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    n_terms = np.bincount(parent_ids, minlength=len(words.vocabulary))
    has_terms = n_terms[words.ids] > 0
    word_ids = words.ids[has_terms]
    rows = words.rows[has_terms]
    terms = term_ids[np.argsort(parent_ids)][
        arrays.concat_ranges(arrays.offsets(n_terms)[word_ids], n_terms[word_ids])
    ]
    packed_keys, counts = np.unique(
        rows.repeat(n_terms[word_ids]) << 32 | terms, return_counts=True
    )
    return TermCounts(
        vocabulary, packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts, words.lengths
    )


class SparseVectors(NamedTuple):
    """Concatenated L2-normalized sparse vectors, with each text's original norm and word count."""

    n_terms: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    norms: np.ndarray
    n_words: np.ndarray


class Vectorizer(NamedTuple):
    """A fitted TF-IDF vectorizer: the vocabulary and each term's inverse document frequency."""

    vocabulary: pa.StringArray
    idf: np.ndarray

    def vectors(self, texts: pa.StringArray) -> SparseVectors:
        """Return L2-normalized TF-IDF vectors, weighting each term by (1 + log count) * idf."""
        _, rows, terms, counts, n_words = count_terms(texts, self.vocabulary)
        weights = (1 + np.log(counts)) * self.idf[terms]
        norms = np.sqrt(np.bincount(rows, weights**2, len(texts)))
        return SparseVectors(
            np.bincount(rows, minlength=len(texts)),
            terms,
            weights / norms[rows],
            norms,
            n_words,
        )


def fit_vectorizer(docs: DataFrame, terms: Sequence[str]) -> Vectorizer:
    """Fit IDF weights for ``terms`` over all documents. Each task emits one partial count per term."""
    vocabulary = pa.array(terms, pa.string())

    def count_docs_by_term(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), np.int64)
        for chunk in arrays.chunks(batches):
            totals += np.bincount(
                count_terms(chunk["text"], vocabulary).terms, minlength=len(vocabulary)
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "n_docs": totals[totals > 0]}
        )

    doc_counts = (
        select_id_and_text(docs)
        .mapInArrow(count_docs_by_term, "term bigint, n_docs bigint")
        .groupBy("term")
        .sum("n_docs")
    )
    doc_frequencies = np.zeros(len(vocabulary))
    for term, n_docs in doc_counts.collect():
        doc_frequencies[term] = n_docs
    return Vectorizer(
        vocabulary, 1 + np.log((1 + docs.count()) / (1 + doc_frequencies))
    )
