"""Test that vectorized tokenization and hashing match processing each text individually."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wayfolk.llm import words
from wayfolk.llm.words import ALPHANUMERIC, Words, slice_bounds

TEXTS = st.lists(
    st.none() | st.text("aB1é😀\x00\x1f\u00a0. \t\n\x0b\x0c\r", max_size=40), max_size=6
)


def split(tokenized):
    tokens = [
        tokenized.data[start:end].tobytes()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert (
        len(set(tokens))
        == len(set(tokenized.hashes))
        == len(set(zip(tokens, tokenized.hashes)))
    )
    return [
        tokens[start:end] for start, end in zip(tokenized.firsts, tokenized.firsts[1:])
    ]


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    sliced_array = pa.array(["skipped", *texts], pa.string())[1:]
    assert split(Words.of(sliced_array)) == [
        (text or "").encode().split() for text in texts
    ]


@settings(deadline=None)
@given(TEXTS)
def test_alphanumeric_tokenization_lowercases_ascii_only(texts):
    expected = [
        re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
        for text in texts
    ]
    assert (
        split(Words.of(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True))
        == expected
    )


def test_slices_cover_all_rows_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(words, "BYTES_PER_SLICE", 10)
    assert slice_bounds(pa.array(["abc", None, "x" * 50, "abcd", "efgh", "i"])) == [
        (0, 3),
        (3, 5),
        (5, 6),
    ]
    assert slice_bounds(pa.array([], pa.string())) == []
