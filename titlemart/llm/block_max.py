"""Exact nearest neighbours among sparse unit vectors, with a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from titlemart.llm import arrays

# Similarities are rounded to this many decimal places, so that summation order can't affect tie-breaking.
_DECIMAL_PLACES = 9


class BlockMaxIndex:
    """Per-term (vector, weight) posting lists, split into blocks of adjacent vectors that store their maximum weight.

    A cell holds one term's postings in one block. Empty cells aren't stored, so the index grows only with its postings.
    """

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 64,
    ) -> None:
        n_vectors = vector_ids.max(initial=-1) + 1
        # Cluster vectors by their highest-weighted term to tighten the blocks' upper bounds.
        weight_order = np.lexsort((terms, -weights, vector_ids))
        top_postings = weight_order[arrays.run_start_mask(vector_ids[weight_order])]
        self._vectors = vector_ids[top_postings][
            np.lexsort((weights[top_postings], terms[top_postings]))
        ]
        vector_to_slot = np.zeros(n_vectors, np.int64)
        vector_to_slot[self._vectors] = np.arange(len(self._vectors))

        cells = terms.astype(np.int64) << 32 | vector_to_slot[vector_ids] // block_size
        cell_order = np.argsort(cells)
        self._slots = vector_to_slot[vector_ids][cell_order].astype(np.int32)
        self._weights = weights[cell_order]
        cells, self._starts, self._lengths = np.unique(
            cells[cell_order], return_index=True, return_counts=True
        )
        self._blocks, self._maxima = cells & 0xFFFFFFFF, np.maximum.reduceat(
            self._weights, self._starts
        )
        self._n_cells = np.bincount(cells >> 32, minlength=n_terms)
        self._first_cells = arrays.offsets(self._n_cells)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k vectors with positive cosine similarity, breaking ties by lowest id.

        Blocks are scored in descending order of upper bound, doubling the batch size each time, until no remaining
        block can reach the k-th best score.
        """
        cells = arrays.concat_ranges(self._first_cells[terms], self._n_cells[terms])
        blocks = self._blocks[cells]
        weights = weights.repeat(self._n_cells[terms])
        upper_bounds = np.bincount(blocks, weights * self._maxima[cells])
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 2
        while len(pending_blocks):
            in_batch = (
                np.bincount(pending_blocks[:batch_size], minlength=len(upper_bounds))[
                    blocks
                ]
                > 0
            )
            batch_ids, batch_scores = self._score(cells[in_batch], weights[in_batch])
            ids = np.concatenate([ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 2 * batch_size
            if len(ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - 10.0**-_DECIMAL_PLACES
                ]
        return ids, scores

    def _score(
        self, cells: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings = arrays.concat_ranges(self._starts[cells], self._lengths[cells])
        scores = np.bincount(
            self._slots[postings],
            self._weights[postings] * weights.repeat(self._lengths[cells]),
        )
        slots = np.flatnonzero(scores)
        return self._vectors[slots], scores[slots].round(_DECIMAL_PLACES)
