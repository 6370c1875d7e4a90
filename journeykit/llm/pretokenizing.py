r"""Regex-free pre-tokenization: find the slice boundaries that BPE merges must not cross.

The slices (pre-tokens) are the matches of the standard byte-level pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point maps to one of a few character classes, which drive a small finite automaton. Each class
defines a state transition function. Function composition is associative, so a vectorized prefix scan
gives the state after every code point. The states around a code point then determine whether it starts a slice.
"""

import sys
from dataclasses import dataclass
from enum import IntEnum
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from journeykit.llm.batches import to_binary_array

# The code points with the Unicode property White_Space, as inclusive ranges.
_WHITE_SPACE = (
    *(
        (0x09, 0x0D),
        (0x20, 0x20),
        (0x85, 0x85),
        (0xA0, 0xA0),
        (0x1680, 0x1680),
        (0x2000, 0x200A),
    ),
    *((0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000)),
)
_SURROGATES = range(0xD800, 0xE000)
_UNICODE_PLANE_SIZE = 0x10000

# Letters that appear in contractions have their own classes.
_Class = IntEnum(
    "_Class", "SPACE WHITE NUMBER OTHER APOSTROPHE LETTER S_T_M_D R_V E L", start=0
)
_CLASS_CHARACTERS = {
    _Class.SPACE: " ",
    _Class.APOSTROPHE: "'",
    _Class.S_T_M_D: "stmd",
    _Class.R_V: "rv",
    _Class.E: "e",
    _Class.L: "l",
}

# The QUOTE states have matched a contraction prefix. FRESH is the initial state, and follows a complete contraction.
_State = IntEnum(
    "_State",
    "FRESH SPACE WHITE NUMBERS OTHERS LETTERS QUOTE QUOTE_R_V QUOTE_L",
    start=0,
)
_WHITE_SPACE_STATES = (_State.SPACE, _State.WHITE)
_PARTIAL_CONTRACTION_STATES = (_State.QUOTE_R_V, _State.QUOTE_L)
_CONTRACTION_TRANSITIONS = {
    (_State.QUOTE, _Class.S_T_M_D): _State.FRESH,
    (_State.QUOTE, _Class.R_V): _State.QUOTE_R_V,
    (_State.QUOTE, _Class.L): _State.QUOTE_L,
    (_State.QUOTE_R_V, _Class.E): _State.FRESH,
    (_State.QUOTE_L, _Class.L): _State.FRESH,
}
_RUN_STATES = {
    _Class.SPACE: _State.SPACE,
    _Class.WHITE: _State.WHITE,
    _Class.NUMBER: _State.NUMBERS,
    _Class.OTHER: _State.OTHERS,
}


def find_slice_starts(content: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the byte offset of every slice in concatenated, valid UTF-8 texts that begin at ``text_starts``."""
    if not len(content):
        return np.empty(0, np.int64)
    automaton = _build_automaton()
    is_lead, classes = _classify_code_points(content)
    is_start = np.zeros(len(content) + 1, bool)
    is_start[text_starts] = is_start[0] = True
    first_indices = np.flatnonzero(is_start[:-1][is_lead])

    transitions = automaton.of_class.take(classes)
    transitions[first_indices] = automaton.of_first_class[classes[first_indices]]
    states = automaton.state_reached.take(prefix_scan(transitions, automaton.composed))

    # For lookahead, the end of a text is equivalent to trailing whitespace.
    prev_states = np.roll(states, 1)
    next_states = np.roll(states, -1)
    prev_states[first_indices], next_states[first_indices - 1] = (
        _State.FRESH,
        _State.WHITE,
    )
    context_keys = (prev_states.astype(np.uint16) * len(_State) + states) * len(
        _State
    ) + next_states
    is_start[:-1][is_lead] = automaton.starts_slice.take(context_keys)
    return np.flatnonzero(is_start[:-1])


def find_next_safe_split(content: np.ndarray, start: int, window: int = 4096) -> int:
    """Return an offset after ``start`` where both sides can be pre-tokenized independently, or the end of the text.

    Any run of letters, numbers or symbols ends a slice, so text without whitespace has split points too. The
    exceptions are apostrophes, which may start a contraction, and whitespace, whose slicing depends on lookahead.
    """
    while start < len(content):
        lead_offsets = start + np.flatnonzero(
            content[start : start + window] & 0xC0 != 0x80
        )
        if len(lead_offsets) < 3:
            break
        classes = _classify_code_points(content[lead_offsets[0] : lead_offsets[-1]])[1]
        is_apostrophe = classes == _Class.APOSTROPHE
        run_classes = np.where(
            is_apostrophe, _Class.OTHER, np.minimum(classes, _Class.LETTER)
        )
        can_end_slice = (run_classes > _Class.WHITE) & ~is_apostrophe
        if len(
            boundaries := np.flatnonzero(
                can_end_slice[:-1] & (run_classes[1:] != run_classes[:-1])
            )
        ):
            return int(lead_offsets[boundaries[0] + 1])
        start = lead_offsets[-2]
    return len(content)


def prefix_scan(items: np.ndarray, op_table: np.ndarray) -> np.ndarray:
    """Compute the inclusive scan of an associative operation, given as a square table, in O(n) work, O(log n) steps."""

    def compose(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return op_table.take(left.astype(np.uint16) * len(op_table) + right)

    if len(items) < 2:
        return items
    pair_prefixes = prefix_scan(compose(items[:-1:2], items[1::2]), op_table)
    prefixes = np.empty_like(items)
    prefixes[0], prefixes[1::2] = items[0], pair_prefixes
    prefixes[2::2] = compose(pair_prefixes[: (len(items) - 1) // 2], items[2::2])
    return prefixes


def _classify_code_points(content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of UTF-8 lead bytes and the class of each code point."""
    table = _class_table()
    classes = table.take(content)
    multibyte = np.flatnonzero(content >= 0xC0)
    n_continuation = (
        1 + (content[multibyte] >= 0xE0).astype(np.int32) + (content[multibyte] >= 0xF0)
    )
    code_points = content[multibyte] & (0x3F >> n_continuation)
    for offset in (1, 2, 3):
        incomplete = np.flatnonzero(n_continuation >= offset)
        code_points[incomplete] = (
            code_points[incomplete] << 6
            | content[multibyte[incomplete] + offset] & 0x3F
        )
    classes[multibyte] = table[code_points]
    is_lead = content & 0xC0 != 0x80
    return is_lead, classes[is_lead]


@cache
def _class_table() -> np.ndarray:
    """Build the lookup table from code point to class. Letters and numbers follow Arrow's Unicode tables."""
    table = np.full(sys.maxunicode + 1, _Class.OTHER, np.uint8)
    for first in range(0, len(table), _UNICODE_PLANE_SIZE):
        code_points = np.setdiff1d(
            np.arange(first, first + _UNICODE_PLANE_SIZE),
            _SURROGATES,
            assume_unique=True,
        )
        content = np.frombuffer(
            code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
        )
        offsets = np.append(np.flatnonzero(content & 0xC0 != 0x80), len(content))
        characters = to_binary_array(content, offsets).view(pa.string())
        for kind, predicate in (
            (_Class.LETTER, pc.utf8_is_alpha),
            (_Class.NUMBER, pc.utf8_is_numeric),
        ):
            table[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
                kind
            )
    for first, last in _WHITE_SPACE:
        table[first : last + 1] = _Class.WHITE
    for kind, characters in _CLASS_CHARACTERS.items():
        table[list(characters.encode())] = kind
    return table


def _next_state(state: _State, kind: _Class) -> _State:
    if kind == _Class.APOSTROPHE:
        # After a space or a symbol, the apostrophe belongs to the symbol slice already in progress.
        return (
            _State.OTHERS
            if state in (_State.SPACE, _State.OTHERS, _State.QUOTE)
            else _State.QUOTE
        )
    return _CONTRACTION_TRANSITIONS.get(
        (state, kind), _RUN_STATES.get(kind, _State.LETTERS)
    )


def _starts_slice(prev_state: _State, state: _State, next_state: _State) -> bool:
    """Return whether a code point starts a slice, given the states after the previous, current and next code points."""
    if state in _WHITE_SPACE_STATES:
        return (
            prev_state not in _WHITE_SPACE_STATES
            or next_state not in _WHITE_SPACE_STATES
        )
    if state in _PARTIAL_CONTRACTION_STATES:
        return next_state != _State.FRESH
    if state == _State.FRESH or prev_state == _State.SPACE:
        return False
    same_slice_predecessors = {
        _State.LETTERS: _PARTIAL_CONTRACTION_STATES,
        _State.OTHERS: (_State.QUOTE,),
    }
    return prev_state != state and prev_state not in same_slice_predecessors.get(
        state, ()
    )


@dataclass(frozen=True)
class _Automaton:
    """Lookup tables for the automaton, with every reachable transition function represented by an integer id."""

    of_class: np.ndarray
    of_first_class: np.ndarray
    composed: np.ndarray
    state_reached: np.ndarray
    starts_slice: np.ndarray


@cache
def _build_automaton() -> _Automaton:
    def compose(left: tuple, right: tuple) -> tuple:
        return tuple(right[state] for state in left)

    class_transitions = [
        tuple(_next_state(state, kind) for state in _State) for kind in _Class
    ]
    # Reset the state at the first code point of each text, so that nothing carries over from the previous text.
    initial_transitions = [
        compose((_State.FRESH,) * len(_State), transition)
        for transition in class_transitions
    ]
    transitions = list(dict.fromkeys(class_transitions + initial_transitions))
    for transition in transitions:
        transitions += sorted(
            {compose(transition, step) for step in class_transitions} - set(transitions)
        )
    transition_ids = {transition: index for index, transition in enumerate(transitions)}
    return _Automaton(
        np.array(
            [transition_ids[transition] for transition in class_transitions], np.uint8
        ),
        np.array(
            [transition_ids[transition] for transition in initial_transitions], np.uint8
        ),
        np.array(
            [
                [transition_ids[compose(left, right)] for right in transitions]
                for left in transitions
            ],
            np.uint8,
        ),
        np.array([transition[_State.FRESH] for transition in transitions], np.uint8),
        np.array([_starts_slice(*states) for states in product(_State, repeat=3)]),
    )
