"""The helpers that tasks use on Arrow batches."""

import re

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from journeykit.llm.batches import (
    WordCache,
    split_by_text_size,
    frugal_task,
    get_or_create_cached,
    split_words,
)
from journeykit.llm.columns import WORD_PATTERN

TEXTS = st.lists(
    st.text(" \t\n\x0b\x0c\r\x1c\x85 abé", max_size=12), min_size=1, max_size=8
)


@given(TEXTS)
@settings(deadline=None)
def test_words_end_only_at_ascii_white_space(texts):
    words = split_words(pa.array(["left out", *texts]).slice(1))
    spelled = words.vocabulary.take(words.codes).to_pylist()
    found = [spelled[start:end] for start, end in zip(words.offsets, words.offsets[1:])]
    assert found == [re.findall(WORD_PATTERN, text) for text in texts]


@given(TEXTS)
@settings(deadline=None)
def test_slices_hold_every_row_and_exceed_the_size_by_one_text_at_most(texts):
    slices = [
        part["text"].to_pylist()
        for part in split_by_text_size([pa.record_batch({"text": texts})], 10)
    ]
    assert sum(slices, []) == texts
    assert all(len("".join(part[:-1]).encode()) < 10 for part in slices)


@given(
    st.lists(st.sets(st.text("abc", max_size=3)), max_size=6),
    st.sampled_from([40, 10_000]),
)
@settings(deadline=None)
def test_the_word_cache_gives_the_function_s_values_whether_or_not_it_overflows(
    lookups, max_bytes
):
    computed = []

    def upper(words):
        computed.extend(words.to_pylist())
        return pc.utf8_upper(words)

    cache = WordCache(upper, max_bytes)
    for words in map(list, lookups):
        assert cache.lookup(pa.array(words, pa.string())).to_pylist() == [
            word.upper() for word in words
        ]
    assert max_bytes < 100 or len(computed) == len(set(computed))


def test_a_worker_keeps_an_object_only_while_its_tasks_ask_for_it():
    def task(key: str) -> object:
        with frugal_task():
            return get_or_create_cached(key, object)

    first = task("tokenizer")
    assert task("tokenizer") is first
    task("something else")
    assert task("tokenizer") is not first
