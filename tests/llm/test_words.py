import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import words_of
from tickweave.llm.words import Words, chunk_by_size, hash_windows

TEXTS = st.lists(
    st.none() | st.text("ab É,\t\n\x0b\x0c\r\x1c 😀", max_size=30), max_size=6
)


def decode_words(tokenized: Words) -> list[list[str]]:
    return [
        tokenized.vocabulary.take(codes).to_pylist()
        for codes in np.split(tokenized.codes, tokenized.bounds[1:])[:-1]
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_only(texts):
    assert decode_words(Words.of(pa.array(texts, pa.string()))) == [
        words_of(text) for text in texts
    ]


def test_normalization_lowercases_and_strips_punctuation():
    texts = pa.array(["“Élan”—it's 42%!", None, "... --", "A b"])
    assert decode_words(Words.folded(texts)) == [
        ["élan", "it", "s", "42"],
        [],
        [],
        ["a", "b"],
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=40).map(" ".join), max_size=4), st.integers(1, 12)
)
def test_window_hashes_match_iff_words_match(texts, window_size):
    tokenized = Words.of(pa.array(texts, pa.string()))
    hashes = hash_windows(tokenized.hashes(), tokenized.bounds, window_size)[0].tolist()
    ngrams = [
        tuple(words[start : start + window_size])
        for words in map(words_of, texts)
        for start in range(len(words) - window_size + 1)
    ]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_chunks_cover_all_items_and_end_after_oversized_item():
    assert list(chunk_by_size(np.array([3, 3, 3, 50, 0, 1]), 8)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(chunk_by_size(np.array([], int), 8)) == []
