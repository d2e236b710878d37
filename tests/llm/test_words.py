"""Tests for vectorized word tokenization and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from townmark.llm.arrays import split_by_size, text_slices
from townmark.llm.words import hash_words, ngram_hashes, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab é\t\n\v\f\r\x1c\xa0\0😀"), min_size=1))
def test_splits_words_on_ascii_whitespace(texts):
    words, vocabulary = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    actual = [vocabulary.take(row).to_pylist() for row in words.rows()]
    assert actual == [(text or "").encode().split() for text in texts]


def test_optionally_splits_punctuation_into_separate_tokens():
    words, vocabulary = split_words(pa.array(["so,so!! é"]), part_punctuation=True)
    assert vocabulary.take(words.values).to_pylist() == [
        b"so",
        b",",
        b"so",
        b"!!",
        "é".encode(),
    ]


def test_ngrams_are_order_sensitive_and_do_not_cross_documents():
    bigrams = ngram_hashes(hash_words(pa.array(["a b a", "b", "", "a  b"])), 2)
    first, second, third, fourth = (row.tolist() for row in bigrams.rows())
    assert first[0] != first[1] and (second, third, fourth) == ([], [], first[:1])


def test_slices_are_size_bounded_but_never_split_a_document():
    assert list(split_by_size(np.array([2, 2, 9, 0, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    slices = text_slices([pa.array(["abcdef", None, "g"])], 3)
    assert [texts.to_pylist() for texts in slices] == [["abcdef"], ["", "g"]]
