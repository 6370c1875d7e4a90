"""Exact Jaccard similarity join for one tile of sets, based on set-relation skipping (Wang, Qin, Lin, Zhang and Chang, 2017).

Two optimizations reduce the work. Index-level skipping groups each posting list into blocks by set size,
sorted by shingle position, so the first entry to fail the positional filter prunes the rest of its block.
Answer-level skipping relies on highly similar sets having nearly the same matches: only one of them, the pivot,
probes the index, and the others adjust its overlap counts for the few shingles in which they differ from it.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from journeykit.llm.batches import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_run_starts,
)


def ceil_fraction(sizes: np.ndarray | int, fraction: Fraction) -> np.ndarray | int:
    """Compute ``ceil(sizes * fraction)`` using exact integer arithmetic."""
    return -(-sizes * fraction.numerator // fraction.denominator)


def find_similar_sets(
    shingles: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
    query_mask: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's index with the indices of all sets, itself included, whose similarity meets ``threshold``.

    ``shingles`` is the concatenation of all sets, which must be non-empty. If ``query_mask`` is given, only
    the selected sets are queried, and they are matched only against the unselected sets.

    Jaccard distance satisfies the triangle inequality, so probing with a pivot at ``threshold - radius``
    finds every match of every set within ``radius`` of that pivot.
    """
    radius = min(1 - threshold, threshold / 3)
    probe_threshold = threshold - radius
    reuse_threshold = 1 - radius
    index = BlockIndex(shingles, sizes, probe_threshold)
    is_pending, is_target = (
        np.ones((2, len(sizes)), bool)
        if query_mask is None
        else (query_mask.copy(), ~query_mask)
    )
    for pivot in range(len(sizes)):
        if not is_pending[pivot]:
            continue
        is_pending[pivot] = False
        candidates = index.probe(pivot)
        candidates = candidates[is_target[candidates] | is_pending[candidates]]
        overlaps = index.overlaps(pivot, candidates)
        is_neighbor = _meets_threshold(
            probe_threshold, overlaps, sizes[pivot] + sizes[candidates]
        )
        neighbors = candidates[is_neighbor]
        overlaps = overlaps[is_neighbor]
        neighbor_sizes = sizes[neighbors]
        neighbor_is_target = is_target[neighbors]
        yield pivot, neighbors[
            _meets_threshold(threshold, overlaps, sizes[pivot] + neighbor_sizes)
            & neighbor_is_target
        ]

        reuse_indices = np.flatnonzero(
            _meets_threshold(reuse_threshold, overlaps, sizes[pivot] + neighbor_sizes)
            & is_pending[neighbors]
        )
        is_pending[neighbors[reuse_indices]] = False
        for i, shared_edits in index.shared_edits(pivot, neighbors, reuse_indices):
            derived_overlaps = overlaps + overlaps[i] - sizes[pivot] + shared_edits
            yield neighbors[i], neighbors[
                _meets_threshold(
                    threshold, derived_overlaps, neighbor_sizes[i] + neighbor_sizes
                )
                & neighbor_is_target
            ]


def _meets_threshold(
    similarity: Fraction, overlaps: np.ndarray, summed_sizes: np.ndarray
) -> np.ndarray:
    return (
        overlaps * similarity.denominator
        >= (summed_sizes - overlaps) * similarity.numerator
    )


class BlockIndex:
    """Inverted index over each set's prefix (its rarest shingles), blocked by set size and sorted by position."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction):
        _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        frequency_ranks = np.empty(len(counts), np.int64)
        frequency_ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        set_bases = lengths_to_run_ids(sizes) * len(counts)
        self._tokens = np.sort(set_bases + frequency_ranks[codes]) - set_bases
        self._sizes = sizes
        self._starts = lengths_to_offsets(sizes)
        self._threshold = threshold
        self._overlap_share = threshold / (1 + threshold)
        self._prefixes = sizes - ceil_fraction(sizes, threshold) + 1
        self._place_in_pivot = np.full(len(counts), -1)

        # A pair (a, b) is encoded as the composite search key a * stride + b, where b < stride.
        self._stride = int(sizes.max()) + 1
        set_ids = lengths_to_run_ids(self._prefixes)
        positions = concat_ranges(0, self._prefixes)
        token_and_size = (
            self._tokens[self._starts[set_ids] + positions] * self._stride
            + sizes[set_ids]
        )
        order = np.lexsort((positions, token_and_size))
        self._holders = set_ids[order]
        self._block_starts = find_run_starts(token_and_size[order])
        self._blocks = token_and_size[order][self._block_starts]
        block_ids = lengths_to_run_ids(np.diff(self._block_starts, append=len(order)))
        self._block_and_position = block_ids * self._stride + positions[order]

    def probe(self, pivot: int) -> np.ndarray:
        """Return the candidate sets that pass the prefix, length and positional filters.

        From their first common shingle onward, both pivot and candidate must have enough shingles to meet the threshold.
        """
        size = int(self._sizes[pivot])
        prefix_keys = self._set(pivot)[: self._prefixes[pivot]] * self._stride
        max_size = min(
            size * self._threshold.denominator // self._threshold.numerator,
            self._stride - 1,
        )
        first_blocks = np.searchsorted(
            self._blocks, prefix_keys + ceil_fraction(size, self._threshold)
        )
        n_blocks = (
            np.searchsorted(self._blocks, prefix_keys + max_size, "right")
            - first_blocks
        )
        blocks = concat_ranges(first_blocks, n_blocks)

        set_sizes = self._blocks[blocks] % self._stride
        min_overlaps = ceil_fraction(size + set_sizes, self._overlap_share)
        starts = self._block_starts[blocks]
        ends = np.searchsorted(
            self._block_and_position,
            blocks * self._stride + set_sizes - min_overlaps,
            "right",
        )
        n_candidates = np.where(
            size - lengths_to_run_ids(n_blocks) >= min_overlaps, ends - starts, 0
        )
        return np.unique(self._holders[concat_ranges(starts, n_candidates)])

    def overlaps(self, pivot: int, candidates: np.ndarray) -> np.ndarray:
        """Count the shingles that each candidate set shares with the pivot."""
        candidate_indices, _, positions = self._compare(pivot, candidates)
        return np.bincount(candidate_indices[positions >= 0], minlength=len(candidates))

    def shared_edits(
        self, pivot: int, neighbors: np.ndarray, reuse_indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each ``i`` in ``reuse_indices`` with the number of edits ``neighbors[i]`` shares with each neighbor.

        An edit is a shingle added or removed relative to the pivot.
        """
        if not len(reuse_indices):
            return
        neighbor_indices, tokens, positions = self._compare(pivot, neighbors)
        is_missing = np.ones((len(neighbors), self._sizes[pivot]), bool)
        is_missing[neighbor_indices[positions >= 0], positions[positions >= 0]] = False
        missing_rows, missing_positions = np.nonzero(is_missing)
        edit_neighbors = np.concatenate([neighbor_indices[positions < 0], missing_rows])
        edits = np.concatenate(
            [tokens[positions < 0], self._set(pivot)[missing_positions]]
        )

        edit_order = np.argsort(edits)
        neighbor_order = np.argsort(edit_neighbors)
        sorted_edits = edits[edit_order]
        postings = edit_neighbors[edit_order]
        starts = np.searchsorted(sorted_edits, edits[neighbor_order])
        lengths = np.searchsorted(sorted_edits, edits[neighbor_order], "right") - starts
        edit_offsets = lengths_to_offsets(
            np.bincount(edit_neighbors, minlength=len(neighbors))
        )
        for i in reuse_indices:
            edit_slice = slice(edit_offsets[i], edit_offsets[i + 1])
            yield i, np.bincount(
                postings[concat_ranges(starts[edit_slice], lengths[edit_slice])],
                minlength=len(neighbors),
            )

    def _set(self, set_id: int) -> np.ndarray:
        return self._tokens[self._starts[set_id] : self._starts[set_id + 1]]

    def _compare(
        self, pivot: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate index, token and pivot position (-1 if absent) of every shingle in the candidate sets."""
        tokens = self._tokens[
            concat_ranges(self._starts[candidates], self._sizes[candidates])
        ]
        self._place_in_pivot[self._set(pivot)] = np.arange(self._sizes[pivot])
        positions = self._place_in_pivot[tokens]
        self._place_in_pivot[self._set(pivot)] = -1
        return lengths_to_run_ids(self._sizes[candidates]), tokens, positions
