"""Segmentation lattices for marginalising over all splits of a word into pieces from a fixed vocabulary.

Results are exact for words of any length. A long word is first split at boundaries that no piece can span.
Every segmentation shares these boundaries, so the word's likelihood is the product of its sections'. Sections
that are still long are processed in chunks, each resuming from the previous chunk's final forward scores.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from journeykit.llm.batches import (
    to_binary_array,
    split_by_text_size,
    get_bytes_and_offsets,
    lengths_to_run_ids,
    find_run_starts,
)

# Words over the first size are split into sections where possible; sections over the second are processed in chunks.
_SECTION_BYTES, CHUNK_BYTES = 128, 1024

# Size budget per lattice: total word bytes times the number of probability columns.
LATTICE_CELLS = 400_000


class Pieces:
    """A vocabulary of byte strings stored as a trie. Includes every single byte, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.spellings = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        prefixes = sorted(
            {
                piece[:end]
                for piece in self.spellings
                for end in range(1, len(piece) + 1)
            }
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)} | {b"": -1}
        self._steps = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes],
            dtype=np.int64,
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[nodes[piece] for piece in self.spellings]] = np.arange(
            len(self.spellings)
        )
        self.longest = max(map(len, self.spellings))
        self._spanned = np.zeros((256, 256), bool)
        for prefix in prefixes:
            if len(prefix) > 1:
                self._spanned[prefix[-2], prefix[-1]] = True

    @classmethod
    def from_sentencepiece(cls, model_file: str | Path) -> "Pieces":
        """Load a SentencePiece model's text pieces, replacing the word marker with a space. Scores are ignored."""
        model = SentencePieceProcessor(model_file=str(model_file))
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        return cls(piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids))

    def __len__(self) -> int:
        return len(self.spellings)

    def free_gaps(self, word: np.ndarray, spacing: int) -> Iterator[np.ndarray]:
        """Yield split offsets where the adjacent byte pair occurs in no piece, the first per ``spacing`` bytes."""
        stride = spacing * 4096
        for start in range(0, len(word), stride):
            block = word[start : start + stride + 1]
            split_points = np.flatnonzero(~self._spanned[block[:-1], block[1:]])
            yield start + 1 + split_points[find_run_starts(split_points // spacing)]

    def occurrences(
        self, content: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece id of every match in ``content`` that ends at or before ``limits[start]``."""
        matches = [(np.empty(0, np.int64),) * 3]
        starts = np.arange(len(content))
        nodes = np.full(len(content), -1)
        length = 0
        while len(starts):
            nodes = self._steps.get_indexer(nodes * 256 + content[starts + length])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            length = length + 1
            piece_ids = self._piece_at[nodes]
            matches.append(
                (
                    starts[piece_ids >= 0],
                    starts[piece_ids >= 0] + length,
                    piece_ids[piece_ids >= 0],
                )
            )
            can_extend = starts + length < limits[starts]
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return tuple(np.concatenate(column) for column in zip(*matches))


def compute_word_likelihoods(
    words: pa.Array, pieces: Pieces, log_probs: np.ndarray
) -> np.ndarray:
    """Return each word's log-likelihood over all segmentations, for each column of piece log-probabilities."""
    log_likelihoods = np.zeros((len(words), log_probs.shape[1]))
    short_sections, long_sections = _split_sections(words, pieces)
    for batch in split_by_text_size(
        [short_sections], LATTICE_CELLS // max(log_probs.shape[1], 4)
    ):
        np.add.at(
            log_likelihoods,
            batch["word"].to_numpy(),
            Lattice(batch["text"], pieces).log_likelihoods(log_probs),
        )
    for section, word_id in zip(
        long_sections["text"], long_sections["word"].to_numpy()
    ):
        log_likelihoods[word_id] += ChunkedLattice(
            section.as_py(), pieces
        ).log_likelihoods(log_probs)
    return log_likelihoods


def add_expected_counts(
    totals: np.ndarray,
    words: pa.Array,
    columns: np.ndarray,
    counts: np.ndarray,
    pieces: Pieces,
    log_probs: np.ndarray,
) -> None:
    """Accumulate expected piece counts into ``totals``, shaped like ``log_probs``, in each word's assigned column."""
    short_sections, long_sections = _split_sections(words, pieces)
    for batch in split_by_text_size([short_sections], LATTICE_CELLS // 4):
        lattice = Lattice(batch["text"], pieces)
        word_id = batch["word"].to_numpy()[lattice.word]
        cells = lattice.piece * log_probs.shape[1] + columns[word_id]
        np.add.at(
            totals.reshape(-1),
            cells,
            lattice.edge_probabilities(log_probs.take(cells)) * counts[word_id],
        )
    for section, word_id in zip(
        long_sections["text"], long_sections["word"].to_numpy()
    ):
        lattice = ChunkedLattice(section.as_py(), pieces)
        totals[:, columns[word_id]] += counts[word_id] * lattice.expected_uses(
            log_probs[:, columns[word_id]]
        )


def _split_sections(
    words: pa.Array, pieces: Pieces
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return two batches of section ``text`` and ``word`` index: sections that fit in one chunk, and longer ones."""
    content, offsets = get_bytes_and_offsets(words)
    starts = [offsets[:-1]]
    word_ids = [np.arange(len(words))]
    for word_id in np.flatnonzero(np.diff(offsets) > _SECTION_BYTES):
        for split_points in pieces.free_gaps(
            content[offsets[word_id] : offsets[word_id + 1]], _SECTION_BYTES
        ):
            starts.append(offsets[word_id] + split_points)
            word_ids.append(np.full(len(split_points), word_id))
    boundaries = np.append(np.sort(np.concatenate(starts)), len(content))
    sections = pa.record_batch(
        {
            "text": to_binary_array(content, boundaries),
            "word": np.sort(np.concatenate(word_ids)),
        }
    )
    fits_chunk = np.diff(boundaries) <= CHUNK_BYTES
    return sections.filter(fits_chunk), sections.filter(~fits_chunk)


class Lattice:
    """A graph with a node at every byte boundary of each word, including both ends, and an edge per piece match."""

    def __init__(self, words: pa.Array, pieces: Pieces):
        content, offsets = get_bytes_and_offsets(words)
        byte_to_word = lengths_to_run_ids(np.diff(offsets))
        starts, ends, self.piece = pieces.occurrences(
            content, offsets[1:][byte_to_word]
        )
        self.word = byte_to_word[starts]
        self._source, self._target = starts + self.word, ends + self.word
        self._bytes_read, self._bytes_left = (
            ends - offsets[self.word],
            offsets[self.word + 1] - starts,
        )
        self._last_nodes = offsets[1:] + np.arange(len(words))
        self._n_nodes = len(content) + len(words)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood over all segmentations, for each column of piece log-probabilities."""
        return self._sum_paths(
            self._source, self._target, self._bytes_read, log_probs, self.piece
        )[self._last_nodes]

    def edge_probabilities(self, edge_log_probs: np.ndarray) -> np.ndarray:
        """Compute each edge's posterior probability within its word using the forward-backward algorithm."""
        weights = edge_log_probs[:, None]
        rows = np.arange(len(edge_log_probs))
        forward = self._sum_paths(
            self._source, self._target, self._bytes_read, weights, rows
        )[:, 0]
        backward = self._sum_paths(
            self._target, self._source, self._bytes_left, weights, rows
        )[:, 0]
        log_likelihoods = forward[self._last_nodes[self.word]]
        return np.exp(
            forward[self._source]
            + edge_log_probs
            + backward[self._target]
            - log_likelihoods
        )

    def _sum_paths(
        self,
        source: np.ndarray,
        target: np.ndarray,
        depth: np.ndarray,
        log_weights: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        """Run the forward algorithm in log space, one depth at a time, vectorised across all words."""
        order = np.argsort(depth * self._n_nodes + target)
        source = source[order]
        target = target[order]
        rows = rows[order]
        node_starts = find_run_starts(target)
        n_edges = np.diff(node_starts, append=len(target))
        node_offsets = np.append(
            find_run_starts(depth[order][node_starts]), len(node_starts)
        )
        edge_offsets = np.append(node_starts, len(target))[node_offsets]

        node_scores = np.zeros((self._n_nodes, log_weights.shape[1]))
        for start_node, end_node, start, end in zip(
            node_offsets, node_offsets[1:], edge_offsets, edge_offsets[1:]
        ):
            path_scores = node_scores.take(
                source[start:end], axis=0
            ) + log_weights.take(rows[start:end], axis=0)
            group_starts = node_starts[start_node:end_node] - start
            max_scores = np.maximum.reduceat(path_scores, group_starts)
            scaled = np.exp(
                path_scores - max_scores.repeat(n_edges[start_node:end_node], axis=0)
            )
            node_scores[target[group_starts + start]] = max_scores + np.log(
                np.add.reduceat(scaled, group_starts)
            )
        return node_scores


class ChunkedLattice:
    """A lattice for a single word of any length, held in memory one chunk at a time.

    No edge is longer than the longest piece, so only that many forward scores carry over between chunks.
    """

    def __init__(self, word: bytes, pieces: Pieces, chunk_bytes: int = CHUNK_BYTES):
        self._content = np.frombuffer(word, np.uint8)
        self._pieces = pieces
        self._reach = pieces.longest
        self._chunks = [
            (start, min(start + chunk_bytes, len(word)))
            for start in range(0, len(word), chunk_bytes)
        ]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the word's log-likelihood over all segmentations, for each column of piece log-probabilities."""
        prev_scores = self._first_sums(log_probs)
        for chunk in self._chunks:
            prev_scores = self._resume(prev_scores, self._edges(*chunk), log_probs)[0][
                -self._reach :
            ]
        return prev_scores[-1]

    def expected_uses(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute each piece's expected count in the word with a forward and a backward pass over the chunks."""
        log_probs = log_probs[:, None]
        max_piece_len = self._reach
        checkpoints = [self._first_sums(log_probs)]
        for chunk in self._chunks[:-1]:
            checkpoints.append(
                self._resume(checkpoints[-1], self._edges(*chunk), log_probs)[0][
                    -max_piece_len:
                ].copy()
            )

        # Propagate each node's posterior back along its incoming edges, weighted by their share of its forward sum.
        expected_counts = np.zeros(len(log_probs))
        node_probs = np.append(np.zeros(max_piece_len - 1), 1.0)
        for chunk, prev_scores in zip(reversed(self._chunks), reversed(checkpoints)):
            edges = self._edges(*chunk)
            forward, path_scores = self._resume(prev_scores, edges, log_probs)
            edge_probs = np.exp(path_scores[:, :, 0] - forward[max_piece_len:])
            node_probs = np.append(np.zeros(len(edges)), node_probs[:max_piece_len])
            for node in reversed(range(len(edges))):
                edge_probs[node] *= node_probs[node + max_piece_len]
                node_probs[node : node + max_piece_len] += edge_probs[node]
            np.add.at(expected_counts, edges[edges >= 0], edge_probs[edges >= 0])
        return expected_counts

    def _first_sums(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.full((self._reach, log_probs.shape[1]), -np.inf)
        forward[-1] = 0.0
        return forward

    def _edges(self, start: int, end: int) -> np.ndarray:
        """Return incoming piece ids for the node after each byte of a chunk: one per possible predecessor, or -1."""
        context_start = max(start - self._reach + 1, 0)
        content = self._content[context_start:end]
        starts, ends, piece_ids = self._pieces.occurrences(
            content, np.full(len(content), len(content))
        )
        edges = np.full((len(content), self._reach), -1)
        edges[ends - 1, self._reach - (ends - starts)] = piece_ids
        return edges[start - context_start :]

    def _resume(
        self, prev_scores: np.ndarray, edges: np.ndarray, log_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``prev_scores`` extended with the chunk's forward scores, and each edge's contribution to them."""
        path_scores = np.where(
            edges[:, :, None] >= 0, log_probs[edges].astype(float), -np.inf
        )
        forward = np.concatenate(
            [prev_scores, np.empty((len(edges), prev_scores.shape[1]))]
        )
        for node, incoming in enumerate(path_scores):
            incoming += forward[node : node + self._reach]
            forward[node + self._reach] = np.logaddexp.reduce(incoming)
        return forward, path_scores
