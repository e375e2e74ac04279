"""Adaptive prefix filtering for an exact Jaccard similarity join (based on Wang, Li and Feng, 2012).

All sets use the same global ordering, rarest shingle first. If a set of n shingles has similarity at least t with
another, their first m common shingles lie within its first n - ceil(t * n) + m. The basic prefix is the case m = 1.
m is chosen per set: a longer prefix costs more to probe but leaves fewer candidate pairs to verify.

Shingles unique to one document sort first and can never match, so they are omitted from ``shared`` and only reduce
the prefix length.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from titlemart.llm import arrays
from titlemart.llm.shingles import DOC_METADATA_COLUMNS, SharedShingles

PREFIX_COLUMNS = f"{DOC_METADATA_COLUMNS}, fingerprint binary, shared array<bigint>, basic_prefix int, n_matches int"
LINK_COLUMNS = "set_id bigint, root bigint, n_links bigint"

_MAX_MATCHES = 8
_MAX_CELLS_PER_BATCH = 2**21


def choose_prefixes(chunk: SharedShingles, threshold: Fraction) -> pa.Table:
    """Choose each document's prefix and return a table with ``PREFIX_COLUMNS``.

    A set with too few shared shingles to reach the threshold gets an empty ``shared`` list. The remaining sets have the
    same fingerprint if their sizes and shared shingles match, since they are then equally similar to any third set.
    """
    sizes = chunk.roster["n_shingles"].to_numpy()
    n_shared = np.bincount(chunk.rows, minlength=len(sizes))
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    basic_lengths = np.maximum(n_shared - min_overlap + 1, 0)

    # Cost model: each prefix shingle costs one probe per other document that contains it. At most one in m probes
    # yields a candidate, and the cost of verifying a candidate is the set size.
    m_options = np.minimum(np.arange(1, _MAX_MATCHES + 1), min_overlap[:, None])
    starts = arrays.offsets(n_shared)[:-1, None]
    cum_probes = arrays.offsets(chunk.totals.astype(np.int64) - 1)
    n_probes = (
        cum_probes[
            starts
            + np.minimum(basic_lengths[:, None] + m_options - 1, n_shared[:, None])
        ]
        - cum_probes[starts]
    )
    n_matches = (
        np.argmin(
            n_probes + n_probes // m_options * sizes[:, None].astype(float), axis=1
        )
        + 1
    )

    shared = arrays.to_list_array(
        chunk.shingles[basic_lengths[chunk.rows] > 0], n_shared * (basic_lengths > 0)
    )
    digests = [
        xxhash.xxh3_128_digest(shingles.values.to_numpy(), int(size))
        for shingles, size in zip(shared, sizes)
    ]
    return (
        chunk.roster.append_column(
            "fingerprint",
            pc.if_else(basic_lengths > 0, pa.array(digests), chunk.roster["text_key"]),
        )
        .append_column("shared", shared)
        .append_column("basic_prefix", pa.array(basic_lengths, pa.int32()))
        .append_column("n_matches", pa.array(n_matches, pa.int32()))
    )


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Join the two slices of a tile and return each linked set's link count and connected component ``root``.

    Each set represents ``n_copies`` documents. Pairs whose ``earlier_blocks`` overlap are skipped, because an earlier
    block handles them.
    """
    columns = {name: tile[name].combine_chunks() for name in tile.column_names}
    ids = columns["set_id"].to_numpy()
    n_copies = columns["n_copies"].to_numpy()
    left, right = _verify_pairs(
        columns, *_find_candidate_pairs(columns, threshold), threshold
    )
    n_links = np.bincount(left, n_copies[right], len(ids)) + np.bincount(
        right, n_copies[left], len(ids)
    )
    links = {
        "set_id": ids,
        "root": ids[_find_component_roots(len(ids), left, right)],
        "n_links": n_links.astype(np.int64),
    }
    return pa.table(links).filter(n_links > 0)


def _find_candidate_pairs(
    tile: dict[str, pa.Array], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that pass the length filter and whose prefix overlap reaches the smaller ``n_matches``."""
    slices, sizes, n_matches = (
        tile[name].to_numpy() for name in ("slice", "n_shingles", "n_matches")
    )
    prefix_lengths = tile["basic_prefix"].to_numpy() + n_matches - 1
    prefix_indices = arrays.concat_ranges(
        tile["shared"].offsets.to_numpy()[:-1], prefix_lengths
    )
    prefixes = arrays.to_list_array(
        tile["shared"].values.take(prefix_indices), prefix_lengths
    )

    low_rows, high_rows = (
        np.flatnonzero(slices == tile[side][0].as_py())
        for side in ("low_slice", "high_slice")
    )
    overlaps = _intersection_matrix(prefixes.take(low_rows), prefixes.take(high_rows))
    low_indices, high_indices = np.nonzero(
        overlaps >= np.minimum.outer(n_matches[low_rows], n_matches[high_rows])
    )
    left = low_rows[low_indices]
    right = high_rows[high_indices]
    smaller = np.minimum(sizes[left], sizes[right])
    larger = np.maximum(sizes[left], sizes[right])
    is_candidate = ((left < right) | (slices[left] < slices[right])) & _meets_threshold(
        smaller, larger, threshold
    )
    is_candidate &= _intersection_sizes(tile["earlier_blocks"], left, right) == 0
    return left[is_candidate], right[is_candidate]


def _verify_pairs(
    tile: dict[str, pa.Array], left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    sizes = tile["n_shingles"].to_numpy()
    overlaps = _intersection_sizes(tile["shared"], left, right)
    is_link = _meets_threshold(
        overlaps, sizes[left] + sizes[right] - overlaps, threshold
    )
    return left[is_link], right[is_link]


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        numerator.astype(np.int64) * threshold.denominator
        >= denominator * threshold.numerator
    )


def _intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets. Sets that appear in no pair are skipped."""
    is_left, is_right = (
        np.bincount(side, minlength=len(sets)) > 0 for side in (left, right)
    )
    counts = _intersection_matrix(sets.filter(is_left), sets.filter(is_right))
    return counts[np.cumsum(is_left)[left] - 1, np.cumsum(is_right)[right] - 1]


def _intersection_matrix(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Multiply the incidence matrices of both sides over their common values, in batches of bounded size."""
    values = pc.unique(left.flatten())
    values = values.filter(pc.is_in(values, right.flatten()))
    counts = np.zeros((len(left), len(right)), np.int32)
    batch_size = _MAX_CELLS_PER_BATCH // max(len(left), len(right), 1)
    for lhs, rhs in zip(
        _iter_incidence_matrices(left, values, batch_size),
        _iter_incidence_matrices(right, values, batch_size),
    ):
        counts += (lhs @ rhs.T).astype(np.int32)
    return counts


def _iter_incidence_matrices(
    sets: pa.ListArray, values: pa.Array, batch_size: int
) -> Iterator[np.ndarray]:
    rows = pc.list_parent_indices(sets).to_numpy()
    columns = pc.index_in(sets.flatten(), values).fill_null(-1).to_numpy()
    for start in range(0, len(values), batch_size):
        matrix = np.zeros((len(sets), min(batch_size, len(values) - start)), np.float32)
        in_batch = (columns >= start) & (columns < start + batch_size)
        matrix[rows[in_batch], columns[in_batch] - start] = 1
        yield matrix


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, using union-find with path compression."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
