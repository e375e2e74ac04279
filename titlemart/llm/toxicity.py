"""Toxicity scoring with a k-nearest-neighbour classifier over labelled examples.

Toxic content is often a few words in a text on any topic, so neighbours over the full vocabulary would only match by
topic. The vocabulary is therefore restricted to terms associated with the toxic label. Each document's exact nearest
neighbours are found by TF-IDF cosine similarity and combined in a similarity-weighted vote. Platt scaling, fitted on
the examples' leave-one-out votes, converts the vote to a probability.

Cosine similarity ignores magnitude: a long text with one suspect word has the same direction as a short text full of
it. The calibrator therefore also uses the vector norm and text length as features.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    log,
    when,
    xxhash64,
)

from titlemart.functions import ColumnOrName
from titlemart.llm import arrays
from titlemart.llm.block_max import BlockMaxIndex
from titlemart.llm.calibration import LogisticCalibrator, fit_platt_scaling
from titlemart.llm.frames import select_id_and_text, stored
from titlemart.llm.tfidf import Vectorizer, count_terms, fit_vectorizer
from titlemart.operators.sizing import repartition_if_small

# A term is discriminative if its G-test statistic reaches this threshold (p = 1e-5)
# and its rate in toxic examples is at least _MIN_LIFT times its rate in clean ones.
_MIN_G_STATISTIC = 19.5
_MIN_LIFT = 4
# Examples with the same label are near-duplicates if they match on any of this many shingle MinHashes.
_NUM_MINHASHES = 4
_SHINGLE_WIDTH = 5
_REHASH_MULTIPLIER = 0x2545F4914F6CDD1D
# A neighbour's weight is its cosine similarity raised to _SHARPNESS. _DOUBT is a small prior weight on the clean
# class, so that a few low-similarity neighbours can't dominate the vote.
_SHARPNESS = 4
_DOUBT = 0.1

_VECTOR_COLUMNS = "doc_id bigint, toxic boolean, terms array<bigint>, weights array<double>, norm double, n_words bigint"
_PREDICTION_COLUMNS = "score double, evidence array<struct<doc_id: bigint, similarity: double, toxic: boolean>>"


class ExampleIndex(NamedTuple):
    """An index of labelled examples sorted by id, with the number of neighbours ``k`` used for voting."""

    index: BlockMaxIndex
    doc_ids: np.ndarray
    is_toxic: np.ndarray
    k: int

    def vote(self, neighbours: np.ndarray, similarities: np.ndarray) -> float:
        """Return the smoothed, similarity-weighted fraction of toxic neighbours."""
        weights = similarities**_SHARPNESS
        return weights @ self.is_toxic[neighbours] / (weights.sum() + _DOUBT)

    def evidence(
        self, neighbours: np.ndarray, similarities: np.ndarray
    ) -> pa.StructArray:
        """Return (doc_id, similarity, toxic) for each neighbour."""
        columns = [self.doc_ids[neighbours], similarities, self.is_toxic[neighbours]]
        return pa.StructArray.from_arrays(columns, ["doc_id", "similarity", "toxic"])


class ToxicityModel(NamedTuple):
    """A fitted vectorizer, an example index and a calibrator that maps votes to probabilities."""

    vectorizer: Vectorizer
    examples: ExampleIndex
    curve: LogisticCalibrator

    def verdict(self, text: ColumnOrName) -> Column:
        """Return a struct column of ``score`` (0 to 1) and ``evidence`` (the neighbours, most similar first).

        Ties are broken by id. Texts are never truncated. A text with no discriminative terms, including a null or
        empty one, has no evidence and gets the same baseline score as examples without such terms.
        """

        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._judge(texts[text_slice])
                    for text_slice in arrays.text_runs(texts)
                ]
            )

        return arrow_udf(predict, _PREDICTION_COLUMNS)(coalesce(text, lit("")))

    def _judge(self, texts: pa.StringArray) -> pa.StructArray:
        vectors = self.vectorizer.vectors(texts)
        examples = self.examples
        offsets = arrays.offsets(vectors.n_terms)
        votes = np.zeros(len(texts))
        n_neighbours = np.zeros(len(texts), np.int64)
        matches = [(np.empty(0, np.int64), np.empty(0))]
        for row in np.flatnonzero(vectors.n_terms):
            term_slice = slice(offsets[row], offsets[row + 1])
            matches.append(
                examples.index.nearest(
                    vectors.terms[term_slice], vectors.weights[term_slice], examples.k
                )
            )
            votes[row], n_neighbours[row] = examples.vote(*matches[-1]), len(
                matches[-1][0]
            )
        evidence = arrays.to_list_array(
            examples.evidence(*map(np.concatenate, zip(*matches))), n_neighbours
        )
        scores = self.curve.probabilities(
            _calibration_features(votes, vectors.norms, vectors.n_words)
        )
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 15,
    max_examples: int = 20_000,
    max_postings: int = 4_000_000,
) -> ToxicityModel:
    """Fit a toxicity model using only document texts and the 0/1 ``labels``, given as (doc_id, toxic).

    The examples are a deterministic pseudo-random sample of at most ``max_examples`` labelled ids. All their
    discriminative terms are used, with document frequencies computed over the full corpus. The whole model is sent to
    each task, so a sample with more than ``max_postings`` (example, term) pairs is rejected before it is collected.

    Null ids, null labels, unmatched labels and texts without words are excluded from the examples. An id is toxic if
    any of its labels is 1. If an id has several texts, the lexicographically greatest is used. Exact and near
    duplicates count as one example. Without toxic examples, every score is 0. Other columns are ignored.
    """
    docs = repartition_if_small(docs)
    examples = _sample_examples(docs, labels, max_examples)
    vectorizer = fit_vectorizer(
        docs, _select_discriminative_terms(examples, max_postings)
    )
    vectors = stored(_vectors(examples, vectorizer))
    table = vectors.toArrow().sort_by("doc_id")
    terms, weights = (table[name].combine_chunks() for name in ("terms", "weights"))
    index = BlockMaxIndex(
        pc.list_parent_indices(terms).to_numpy(),
        terms.flatten().to_numpy(),
        weights.flatten().to_numpy(),
        len(vectorizer.vocabulary),
    )
    example_index = ExampleIndex(
        index, table["doc_id"].to_numpy(), table["toxic"].to_numpy(), k
    )
    features = _calibration_features(
        _leave_one_out_votes(example_index, vectors),
        table["norm"].to_numpy(),
        table["n_words"].to_numpy(),
    )
    return ToxicityModel(
        vectorizer, example_index, fit_platt_scaling(features, example_index.is_toxic)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score, evidence) for every row, including duplicates. See ``ToxicityModel.verdict``.

    Scoring itself needs no shuffle. Empty input produces an empty result. Other columns are ignored.
    """
    return (
        repartition_if_small(docs)
        .select("doc_id", model.verdict("text").alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all input columns regardless of name."""
    return repartition_if_small(docs).where(model.verdict("text")["score"] < threshold)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a deduplicated sample of (doc_id, toxic, text). Both broadcasts have at most ``max_examples`` rows."""
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(expr("max(boolean(toxic)) AS toxic"))
    )
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled_docs = select_id_and_text(docs).join(broadcast(sample), "doc_id")
    examples = stored(
        labelled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )

    minhashes = examples.mapInArrow(
        _compute_minhashes, "doc_id bigint, toxic boolean, slot bigint, hash bigint"
    )
    bucket_min_ids = minhashes.groupBy("toxic", "slot", "hash").agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated_ids = stored(
        bucket_min_ids.groupBy("doc_id").count().where(col("count") == _NUM_MINHASHES)
    )
    return examples.join(broadcast(deduplicated_ids), "doc_id", "left_semi")


def _compute_minhashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches):
        words = arrays.split_words(chunk["text"])
        n_windows = np.maximum(words.lengths - _SHINGLE_WIDTH + 1, words.lengths > 0)
        shingles = words.window_hashes(_SHINGLE_WIDTH, n_windows)
        offsets = arrays.offsets(n_windows)[:-1][n_windows > 0]
        labels = chunk.select(["doc_id", "toxic"]).filter(n_windows > 0)
        for slot in range(_NUM_MINHASHES):
            minhashes = pa.array(
                np.minimum.reduceat(
                    shingles * (_REHASH_MULTIPLIER**slot % 2**63), offsets
                )
            )
            yield labels.append_column(
                "slot", pa.repeat(slot, len(labels))
            ).append_column("hash", minhashes)


def _select_discriminative_terms(examples: DataFrame, max_postings: int) -> list[str]:
    """Return the sorted terms that are significantly more frequent in toxic examples than in clean ones."""
    class_counts = dict(examples.groupBy("toxic").count().collect())
    n_toxic = class_counts.get(True, 0)
    n_clean = class_counts.get(False, 0)
    partial_counts = examples.mapInArrow(
        _count_examples_by_term, "term string, toxic bigint, clean bigint"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    def log_likelihood(n_present: Column, n_absent: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / (n_present + n_absent))).otherwise(0.0)
            for n in (n_present, n_absent)
        )

    toxic, clean = col("toxic"), col("clean")
    per_class_ll = log_likelihood(toxic, n_toxic - toxic) + log_likelihood(
        clean, n_clean - clean
    )
    pooled_ll = log_likelihood(toxic + clean, n_toxic + n_clean - toxic - clean)
    candidates = counts.where(
        toxic * n_clean >= _MIN_LIFT * clean * n_toxic
    ).withColumn("g", 2 * (per_class_ll - pooled_ll))
    selected_terms = stored(candidates.where(col("g") >= _MIN_G_STATISTIC))
    if (
        n_postings := selected_terms.agg(F.sum(toxic + clean)).first()[0] or 0
    ) > max_postings:
        raise ValueError(
            f"The model would have {n_postings} postings: lower max_examples or raise max_postings"
        )
    return sorted(selected_terms.select("term").toArrow()["term"].to_pylist())


def _count_examples_by_term(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches):
        vocabulary, rows, terms, *_ = count_terms(chunk["text"])
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[rows]
        toxic, clean = (
            np.bincount(terms[mask], minlength=len(vocabulary))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch({"term": vocabulary, "toxic": toxic, "clean": clean})


def _vectors(examples: DataFrame, vectorizer: Vectorizer) -> DataFrame:
    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches):
            vectors = vectorizer.vectors(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "toxic": chunk["toxic"],
                    "terms": arrays.to_list_array(vectors.terms, vectors.n_terms),
                    "weights": arrays.to_list_array(vectors.weights, vectors.n_terms),
                    "norm": vectors.norms,
                    "n_words": vectors.n_words,
                }
            )

    return examples.mapInArrow(vectorize, _VECTOR_COLUMNS)


def _leave_one_out_votes(examples: ExampleIndex, vectors: DataFrame) -> np.ndarray:
    """Compute each example's k-NN vote, excluding the example from its own neighbours."""

    def compute_vote(doc_id: int, terms: list[int], weights: list[float]) -> float:
        neighbours, similarities = examples.index.nearest(
            np.array(terms, np.int64), np.array(weights), examples.k + 1
        )
        non_self_idx = np.flatnonzero(examples.doc_ids[neighbours] != doc_id)[
            : examples.k
        ]
        return examples.vote(neighbours[non_self_idx], similarities[non_self_idx])

    def compute_partition_votes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [compute_vote(**example) for example in batch.to_pylist()]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "vote": pa.array(votes, pa.float64())}
            )

    votes = vectors.select("doc_id", "terms", "weights").mapInArrow(
        compute_partition_votes, "doc_id bigint, vote double"
    )
    return votes.toArrow().sort_by("doc_id")["vote"].to_numpy()


def _calibration_features(
    votes: np.ndarray, norms: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Build the calibrator's feature matrix. Text length only accounts for chance matches of discriminative terms."""
    return np.column_stack([votes, np.log1p(norms), np.log1p(n_words) * (norms > 0)])
