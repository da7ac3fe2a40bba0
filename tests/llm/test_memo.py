"""Tests for the fixed-size memoization cache, checked against the uncached function."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftally.llm.memo import MemoCache


def doubled_vowels(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text.replace("a", "aa").encode() for text in texts.to_pylist()],
        pa.large_binary(),
    )


def column(texts: list[str]) -> pa.Array:
    return pa.array(texts, pa.large_string())


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.text("ab\0é", max_size=30), max_size=20), max_size=6),
    st.sampled_from([1, 8, 1000]),
)
def test_cached_results_match_uncached_for_any_capacity(batches, capacity):
    cache = MemoCache(doubled_vowels, capacity)
    for texts in map(column, batches * 2):
        assert cache(texts) == doubled_vowels(texts)


def test_keys_differing_only_in_suffix_do_not_collide():
    cache = MemoCache(doubled_vowels, 1)
    for text in [
        "b" * length + suffix
        for length in (0, 7, 22, 23, 24, 256)
        for suffix in ("", "\0", "c", "")
    ]:
        assert cache(column([text])).to_pylist() == [text.encode()]


def test_only_cache_misses_and_oversized_entries_are_computed():
    calls = []

    def spy(texts: pa.Array) -> pa.Array:
        calls.append(texts.to_pylist())
        return doubled_vowels(texts)

    cache = MemoCache(spy, 1000)
    long_text = "b" * 24
    text_with_long_result = "a" * 12
    cache(column(["known", long_text, text_with_long_result]))
    cache(column(["new", "known", long_text, text_with_long_result]))
    assert calls[1] == ["new", long_text, text_with_long_result]
