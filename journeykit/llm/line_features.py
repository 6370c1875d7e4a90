"""Per-line feature extraction for the quality model.

Texts are processed one window at a time and never copied, so a very long text needs little more memory than one
hash per word plus its line features. Feature values are independent of window boundaries.
"""

import re
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from journeykit.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_run_ids,
    split_words,
)

# Character classes whose fraction of a line is a feature. All other characters count as ordinary letters.
_CHARACTER_KINDS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": string.whitespace,
    "punctuation": ".,;:'\"()-",
    "exclamations": "!?",
    "separators": "|/\\_=~",
    "symbols": "#*$%&<>^@+{}[]`",
}
_SENTENCE_ENDS = list(b'.?"')

FEATURES = (
    *_CHARACTER_KINDS,
    "log_words",
    "log_word_length",
    "short_words",
    "stutters",
    "words_seen_in_line",
    "phrases_seen_in_text",
    "duplicate_line",
    "ends_sentence",
    "first_line",
    "last_line",
)

# Smoothing terms added to byte and word counts, so that very short lines do not produce extreme ratios.
_CALM_BYTES, _CALM_WORDS = 20, 4

_WINDOW_BYTES = 1 << 18

# Above this many windows, hashes are partitioned by their lowest bits and sorted one partition at a time.
_WINDOWS_AT_ONCE, _SHARES = 32, 4

_WHITE_SPACE = re.compile(rb"\s|\Z")

_KIND_OF_BYTE = np.full(256, len(_CHARACTER_KINDS), np.uint8)
for _kind, _characters in enumerate(_CHARACTER_KINDS.values()):
    _KIND_OF_BYTE[list(_characters.encode())] = _kind
_IS_VISIBLE = _KIND_OF_BYTE != FEATURES.index("spaces")


@dataclass(frozen=True)
class LineFeatures:
    """The text index, line number, byte length and features of each non-blank line in a batch, in input order."""

    text: np.ndarray
    number: np.ndarray
    length: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array, window: int = _WINDOW_BYTES) -> LineFeatures:
    """Split texts at line feeds and compute the ``FEATURES`` of each line."""
    content, text_offsets = get_bytes_and_offsets(texts)
    starts, ends, text_ids, line_numbers = _find_nonblank_lines(
        content, text_offsets, window
    )
    # For counting, each line's range includes the whitespace up to the next line.
    offsets = np.append(starts, len(content))
    lengths = ends - starts
    features = np.zeros((len(starts), len(FEATURES)), np.float32)
    cols = dict(zip(FEATURES, features.T))

    char_counts = dict(zip(_CHARACTER_KINDS, _count_kinds(content, offsets, window).T))
    char_counts["spaces"] -= offsets[1:] - ends
    for name in _CHARACTER_KINDS:
        cols[name][:] = char_counts.pop(name) / (lengths + _CALM_BYTES)
    cols["duplicate_line"][:] = _is_duplicate(
        _hash_rows(text_ids, _hash_lines(content, starts, ends))
    )
    cols["ends_sentence"][:] = np.isin(content[ends - 1], _SENTENCE_ENDS)
    cols["first_line"][:], cols["last_line"][:] = (
        np.diff(text_ids, prepend=-1) != 0,
        np.diff(text_ids, append=-1) != 0,
    )
    hashes, n_words, n_short = _hash_words(content, offsets, window)

    cols["log_words"][:] = np.log(n_words)
    cols["log_word_length"][:] = np.log(
        (lengths + _CALM_BYTES) / (n_words + _CALM_WORDS)
    )
    for name, counts in {
        "short_words": n_short,
        **_count_repeats(hashes, n_words, text_ids, window // 8 + 1),
    }.items():
        cols[name][:] = counts / (n_words + _CALM_WORDS)
    return LineFeatures(text_ids, line_numbers, lengths, features)


def _find_nonblank_lines(
    content: np.ndarray, text_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the start and end byte offsets, text index and line number of each trimmed, non-blank line."""
    window_starts = range(0, len(content), window)
    new_lines = (
        start + 1 + np.flatnonzero(content[start : start + window] == ord("\n"))
        for start in window_starts
    )
    breaks = np.concatenate([np.empty(0, np.int64), *new_lines])
    offsets = np.union1d(breaks, text_offsets)
    starts = offsets[1:].copy()
    ends = offsets[:-1].copy()
    for start in window_starts:
        lines, bounds = _find_overlapping_runs(offsets, start, start + window)
        visible = np.flatnonzero(_IS_VISIBLE[content[start : start + window]])
        n_before = np.searchsorted(visible, bounds - start)
        nonblank = np.flatnonzero(np.diff(n_before))
        np.minimum.at(
            starts, lines.start + nonblank, start + visible[n_before[nonblank]]
        )
        ends[lines.start + nonblank] = start + visible[n_before[nonblank + 1] - 1] + 1
    starts, ends = starts[starts < ends], ends[starts < ends]
    text_ids = np.searchsorted(text_offsets, starts, "right") - 1
    line_numbers = np.searchsorted(breaks, starts, "right") - np.searchsorted(
        breaks, text_offsets[text_ids], "right"
    )
    return starts, ends, text_ids, line_numbers


def _find_overlapping_runs(
    offsets: np.ndarray, start: int, end: int
) -> tuple[slice, np.ndarray]:
    """Return the slice of runs that overlap ``[start, end)`` and their offsets clipped to that range."""
    first = np.searchsorted(offsets, start, "right") - 1
    stop = np.searchsorted(offsets, min(end, offsets[-1]))
    return slice(first, stop), np.clip(offsets[first : stop + 1], start, end)


def _count_kinds(content: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    n_kinds = len(_CHARACTER_KINDS) + 1
    counts = np.zeros((len(offsets) - 1, n_kinds), np.int32)
    for start in range(offsets[0], len(content), window):
        lines, bounds = _find_overlapping_runs(offsets, start, start + window)
        bin_ids = (
            lengths_to_run_ids(np.diff(bounds)) * n_kinds
            + _KIND_OF_BYTE[content[start : start + window]]
        )
        counts[lines] += np.bincount(bin_ids, minlength=counts[lines].size).reshape(
            -1, n_kinds
        )
    return counts[:, :-1]


def _hash_lines(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    view = memoryview(content)
    return np.fromiter(
        (xxh3_64_intdigest(view[start:end]) for start, end in zip(starts, ends)),
        np.uint64,
    )


def _hash_words(
    content: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return a flat array of word hashes and the per-line counts of words and short words."""
    n_words, n_short = np.zeros((2, len(offsets) - 1), np.int64)
    # Append to one buffer: concatenating a list of arrays would hold the hashes in memory twice.
    hashes, start = bytearray(), offsets[0]
    while start < len(content):
        min_end = min(start + window, len(content))
        end = _WHITE_SPACE.search(
            content, min_end, offsets[np.searchsorted(offsets, min_end)]
        ).start()
        lines, bounds = _find_overlapping_runs(offsets, start, end)
        words = split_words(to_binary_array(content, bounds).view(pa.string()))
        vocab_bytes = words.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        hashes += np.fromiter(map(xxh3_64_intdigest, vocab_bytes), np.uint64)[
            words.codes
        ].tobytes()
        is_short = pc.binary_length(words.vocabulary).to_numpy()[words.codes] <= 3
        n_words[lines] += words.counts
        n_short[lines] += np.diff(lengths_to_offsets(is_short)[words.offsets])
        start = end
    return np.frombuffer(hashes, np.uint64), n_words, n_short


def _count_repeats(
    hashes: np.ndarray, n_words: np.ndarray, text_ids: np.ndarray, window: int
) -> dict[str, np.ndarray]:
    """Count words per line that equal the next word, repeat in the line, or start a trigram repeated in the text."""
    offsets = lengths_to_offsets(n_words)
    starts = range(0, len(hashes), window)
    n_partitions = 1 if len(starts) <= _WINDOWS_AT_ONCE else _SHARES

    def read_window(start: int, lookahead: int) -> tuple[np.ndarray, np.ndarray]:
        lines, bounds = _find_overlapping_runs(
            offsets, start, start + window + lookahead
        )
        return hashes[
            start : start + window + lookahead
        ], lines.start + lengths_to_run_ids(np.diff(bounds))

    def get_word_keys(start: int) -> tuple[np.ndarray, np.ndarray]:
        words, line_ids = read_window(start, 0)
        return _hash_rows(line_ids, words), line_ids

    def get_trigram_keys(start: int) -> tuple[np.ndarray, np.ndarray]:
        words, line_ids = read_window(start, 2)
        idx = np.flatnonzero(text_ids[line_ids[2:]] == text_ids[line_ids[:-2]])
        return (
            _hash_rows(
                text_ids[line_ids[idx]], words[idx], words[idx + 1], words[idx + 2]
            ),
            line_ids[idx],
        )

    def count_duplicates(
        get_keys: Callable[[int], tuple[np.ndarray, np.ndarray]],
    ) -> np.ndarray:
        partition_duplicates = []
        for partition in range(n_partitions):
            key_buffer = bytearray()
            for keys, _ in map(get_keys, starts):
                key_buffer += keys[keys & (n_partitions - 1) == partition].tobytes()
            partition_duplicates.append(
                _find_duplicate_keys(np.frombuffer(key_buffer, np.uint64))
            )
        duplicates = np.sort(np.concatenate(partition_duplicates))
        counts = np.zeros(len(n_words), np.int64)
        for keys, line_ids in map(get_keys, starts if len(duplicates) else []):
            np.add.at(
                counts,
                line_ids[
                    duplicates[np.searchsorted(duplicates, keys) % len(duplicates)]
                    == keys
                ],
                1,
            )
        return counts

    adjacent_repeats = np.zeros(len(n_words), np.int64)
    for words, line_ids in (read_window(start, 1) for start in starts):
        np.add.at(
            adjacent_repeats,
            line_ids[1:][(words[1:] == words[:-1]) & (line_ids[1:] == line_ids[:-1])],
            1,
        )
    repeats = {
        "words_seen_in_line": count_duplicates(get_word_keys),
        "phrases_seen_in_text": count_duplicates(get_trigram_keys),
    }
    return {"stutters": adjacent_repeats, **repeats}


def _find_duplicate_keys(keys: np.ndarray) -> np.ndarray:
    """Sort the keys in place and return the distinct keys that occur more than once."""
    keys.sort()
    equals_previous = np.append(False, keys[1:] == keys[:-1])
    return keys[1:][equals_previous[1:] & ~equals_previous[:-1]]


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row."""
    keys = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        keys = (keys + column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys
