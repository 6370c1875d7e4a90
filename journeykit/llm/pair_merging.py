"""Batched byte-pair encoding, or BPE (Sennrich, Haddow and Birch, 2016; byte-level: Radford et al., 2019).

Each slice (pre-token) starts as single bytes. Adjacent pairs that form a vocabulary token are merged, lowest
rank first and leftmost on ties, until none remain. A token's id is its rank.
"""

import base64
import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from journeykit.errors import DataError
from journeykit.llm.batches import get_bytes_and_offsets, lengths_to_offsets

# Slices up to this many bytes use the vectorized merge, whose cost is quadratic in slice length.
_SHORT_SLICE_BYTES = 96

_NO_MERGE = np.iinfo(np.int32).max


def parse_ranks(content: bytes) -> list[bytes]:
    """Parse a rank file into tokens ordered by rank. Each line holds a base64-encoded token, a space and its rank."""
    try:
        lines = (line.split() for line in content.splitlines() if line)
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
    except ValueError as exc:
        raise DataError(f"not a rank file: {exc}") from exc
    tokens = [token for _, token in ranked]
    if [rank for rank, _ in ranked] != list(range(len(ranked))) or len(
        set(tokens)
    ) < len(tokens):
        raise DataError(
            "the ranks must count from 0 without gaps, and no token may have two"
        )
    if sum(len(token) == 1 for token in tokens) < 256:
        raise DataError("every single byte must be a token")
    return tokens


class PairMerger:
    """Encodes slices as BPE token ids, given a vocabulary in rank order."""

    def __init__(self, tokens: list[bytes]):
        self.spellings = pa.array(tokens, pa.binary())
        self._ranks = ranks = {token: rank for rank, token in enumerate(tokens)}
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = np.fromiter(self._merges(), np.dtype((np.int64, 2)))
        self._pairs = pd.Index(merges[:, 0])
        # Looking up an unknown pair returns index -1, which selects the trailing sentinel.
        self._merged = np.append(merges[:, 1], _NO_MERGE).astype(np.int32)

    def encode(self, slices: pa.Array) -> pa.ListArray:
        """Return each slice's token ids. Slices must be non-empty; a slice in the vocabulary encodes as that token."""
        content, offsets = get_bytes_and_offsets(slices)
        match = pc.index_in(slices, self.spellings).fill_null(-1).to_numpy()
        lengths = np.where(match < 0, np.diff(offsets), 0)
        groups = [
            (np.flatnonzero(match >= 0), match[match >= 0, None]),
            *self._merge_short(content, offsets, lengths),
        ]
        for index in np.flatnonzero(lengths > _SHORT_SLICE_BYTES):
            groups.append((index[None], self._merge_long(slices[index].as_py())[None]))

        counts = np.concatenate([np.full(*ids.shape) for _, ids in groups])
        all_ids = np.concatenate([ids.ravel() for _, ids in groups]).astype(np.uint32)
        id_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), all_ids
        )
        return id_lists.take(
            np.argsort(np.concatenate([indices for indices, _ in groups]))
        )

    def _merges(self) -> Iterator[tuple[int, int]]:
        """Yield every mergeable token pair, encoded as one integer key, with the id of the merged token."""
        for token, rank in self._ranks.items():
            for split in range(1, len(token)):
                if token[:split] in self._ranks and token[split:] in self._ranks:
                    yield self._ranks[token[:split]] * len(self._ranks) + self._ranks[
                        token[split:]
                    ], rank

    def _rank_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * len(self._ranks) + right
        return self._merged[self._pairs.get_indexer(pair_keys.ravel())].reshape(
            pair_keys.shape
        )

    def _merge_short(
        self, content: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of fully merged slices, with a matrix of their token ids.

        All slices with n tokens form a matrix. Each row applies its lowest-rank merge, leaving n - 1 tokens, and
        the slices of n - 1 bytes are then appended. ``ranks`` holds the rank of each token's merge with the next one.
        """
        max_length = lengths[lengths <= _SHORT_SLICE_BYTES].max(initial=0)
        indices = np.empty(0, np.int64)
        ids = ranks = np.empty((0, max_length), np.int32)
        for n in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == n)
            new_ids = self._byte_ids[content[offsets[new_indices, None] + np.arange(n)]]
            new_ranks = np.full_like(new_ids, _NO_MERGE)
            new_ranks[:, :-1] = self._rank_of_pairs(new_ids[:, :-1], new_ids[:, 1:])
            indices, ids, ranks = map(
                np.concatenate,
                ((indices, new_indices), (ids, new_ids), (ranks, new_ranks)),
            )

            rows = np.arange(len(indices))
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[rows, merge_pos]
            can_merge = merged_ids != _NO_MERGE
            yield indices[~can_merge], ids[~can_merge]

            keep_mask = can_merge[:, None] & (np.arange(n) != merge_pos[:, None])
            indices, merge_pos, merged_ids = (
                indices[can_merge],
                merge_pos[can_merge],
                merged_ids[can_merge],
            )
            ids, ranks = (
                matrix[keep_mask].reshape(len(indices), n - 1)
                for matrix in (ids, ranks)
            )
            ids[rows[: len(indices)], merge_pos] = merged_ids
            for pair_pos in (merge_pos - 1, merge_pos):
                valid_rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < n - 2))
                left = pair_pos[valid_rows]
                ranks[valid_rows, left] = self._rank_of_pairs(
                    ids[valid_rows, left], ids[valid_rows, left + 1]
                )

    def _merge_long(self, content: bytes) -> np.ndarray:
        """Encode one slice in O(n log n), using a linked list of tokens and a queue of pair offsets for each rank."""
        size, get_rank = len(content), self._ranks.get
        # For each byte offset: the end of the token starting there (0 if none) and the start of the previous token.
        ends = array("i", range(1, size + 1))
        previous = array("i", range(-1, size))
        queues: dict[int, array] = {}
        rank_heap: list[int] = []

        def get_or_create_queue(rank: int) -> array:
            if rank not in queues:
                queues[rank] = array("i")
                heapq.heappush(rank_heap, rank)
            return queues[rank]

        def get_pair_rank(start: int) -> int | None:
            return (
                get_rank(content[start : ends[ends[start]]])
                if start >= 0 and 0 < ends[start] < size
                else None
            )

        def enqueue(start: int) -> None:
            if (rank := get_pair_rank(start)) is not None:
                get_or_create_queue(rank).append(start)

        for start in range(size):
            enqueue(start)
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            starts = queues.pop(rank)
            np.frombuffer(starts, np.int32).sort()
            for n_processed, start in enumerate(starts, start=1):
                if get_pair_rank(start) != rank:
                    continue
                right_start = ends[start]
                ends[start], ends[right_start] = ends[right_start], 0
                previous[ends[start]] = start
                enqueue(previous[start])
                enqueue(start)
                if rank_heap and rank_heap[0] < rank:
                    get_or_create_queue(rank).extend(starts[n_processed:])
                    break
        token_starts = np.flatnonzero(np.frombuffer(ends, np.int32))
        return np.fromiter(
            (get_rank(content[start : ends[start]]) for start in token_starts), np.int32
        )
