"""Tests for word tokenization and array helpers against plain Python and NumPy references."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from jsonquay.llm import arrays
from jsonquay.llm.words import split_words
from tests.llm.corpora import lowercase_ascii, words_of


@given(st.lists(st.text("aAbé\x00😀 \n\x0b ", max_size=40), max_size=6))
def test_hashes_match_iff_words_are_equal_ignoring_ascii_case(texts):
    words = split_words([text.encode() for text in texts])
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert [word.decode() for word in words.spelled().to_pylist()] == expected
    pairs = set(zip(map(lowercase_ascii, expected), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1)))
def test_factorize_matches_numpy_unique(values):
    hashes = np.array(values, np.uint64)
    for actual, expected in zip(
        arrays.factorize(hashes), np.unique(hashes, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()


@given(
    st.lists(st.lists(st.integers(1, 9), max_size=5), max_size=5), st.integers(-3, 3)
)
def test_lag_and_sum_respect_list_boundaries(lists, lag):
    values = np.array([value for sublist in lists for value in sublist], int)
    counts = np.array([len(sublist) for sublist in lists], int)
    expected = [
        dict(enumerate(sublist)).get(i - lag, 0)
        for sublist in lists
        for i in range(len(sublist))
    ]
    assert arrays.lag_lists(values, counts, lag).tolist() == expected
    assert arrays.sum_lists(values, counts).tolist() == [
        sum(sublist) for sublist in lists
    ]
