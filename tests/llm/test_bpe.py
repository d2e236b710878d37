"""Tests for byte-level BPE, using round trips and tiktoken as the reference."""

import hashlib
import os
import sys
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import values
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from townmark.llm import bpe, jobs
from townmark.llm.arrays import Ragged
from townmark.llm.merges import build_vocabulary, read_ranks, replay_merges

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def expected_ids():
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANK_FILE))
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **options).encode_ordinary


def encode(slices, vocabulary) -> list[list[int]]:
    return [
        row.tolist()
        for ids in bpe.encode_slices(slices, vocabulary)
        for row in ids.rows()
    ]


def test_merges_apply_by_rank_then_left_to_right():
    vocabulary = build_vocabulary(
        BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"aaaa": 259}
    )
    words = Ragged.from_bytes([b"abc", b"", b"aaa", b"aaaaaaa", b"a", b"aab"])
    encoded = [row.tolist() for row in replay_merges(words, vocabulary).rows()]
    assert encoded == [[97, 256], [], [258, 97], [259, 258, 97], [97], [97, 257]]


def test_rejects_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="abc"):
        build_vocabulary(BYTE_RANKS | {b"abc": 256})


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aeinst'l 0.-\n\r\t\x1c\x85\xa0éßд中한ü\u0301😀\0", max_size=80),
        max_size=6,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, expected_ids, texts):
    assert encode([texts], vocabulary) == list(map(expected_ids, texts))


def test_encoding_matches_tiktoken_for_shuffled_vocabulary(vocabulary, expected_ids):
    tokens = [row.tobytes().decode(errors="ignore") for row in vocabulary.tokens.rows()]
    Random(0).shuffle(tokens)
    texts = ["".join(tokens), "\n".join(tokens)]
    assert encode([texts], vocabulary) == list(map(expected_ids, texts))


def test_pretokenization_matches_tiktoken_for_every_code_point(
    vocabulary, expected_ids
):
    """An apostrophe attaches to a preceding symbol, but starts a word after a letter or number."""
    code_points = [cp for cp in range(sys.maxunicode + 1) if not 0xD800 <= cp <= 0xDFFF]
    chunks = (
        code_points[start : start + 4096] for start in range(0, len(code_points), 4096)
    )
    texts = ["'s".join(map(chr, chunk)) + "'s" for chunk in chunks]
    encoded = zip(texts, encode([[text] for text in texts], vocabulary), strict=True)
    assert [
        hex(ord(text[0])) for text, ids in encoded if ids != expected_ids(text)
    ] == []


def test_token_ids_are_independent_of_merge_batch_size(
    vocabulary, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "REPLAY_DISTINCT_WORDS", 30)
    texts = [random_text(25, seed) for seed in range(9)]
    assert encode([[text] for text in texts], vocabulary) == list(
        map(expected_ids, texts)
    )


def test_edge_case_rows_round_trip(spark, tokenizer, expected_ids):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "<|endoftext|>",
        "a" * 20_001,
        " " * 999,
        random_text(400_000, 0),
    ]
    corpus_df = with_conflicting_columns(documents(spark, texts), "ids")
    encoded_df = corpus_df.withColumn("ids", tokenizer.encode("text"))
    actual = values(
        encoded_df.select("doc_id", "ids", tokenizer.decode("ids").cast("string"))
    )
    assert actual == [
        (n, expected_ids(text or ""), text or "") for n, text in enumerate(texts)
    ]
    assert documents(spark, []).select(tokenizer.encode("text")).collect() == []


def test_invalid_utf8_is_encoded_as_replacement_characters(
    spark, tokenizer, expected_ids
):
    # This byte sequence is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert invalid_df.select(tokenizer.encode("text")).first()[0] == expected_ids(
        "a\ufffdb"
    )


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(
    spark, tokenizer, vocabulary
):
    null_ids_df = spark.sql("SELECT CAST(NULL AS array<int>) AS ids")
    assert null_ids_df.select(tokenizer.decode("ids")).first()[0] == b""
    for unknown_id in (-1, tokenizer.size):
        with pytest.raises(ValueError, match="not in the vocabulary"):
            bpe.decode_ids(Ragged(np.array([unknown_id]), np.array([0, 1])), vocabulary)


def test_round_trip_digests_match_on_sample_data(spark, sample_dir, expected_ids):
    def compute_digests(doc_id: int, text: str) -> tuple:
        ids = expected_ids(text)
        hashes = (
            hashlib.sha256(part.encode()) for part in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *(digest.hexdigest() for digest in hashes)

    rows = values(jobs.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert values(jobs.bpe_round_trip(spark, sample_dir)) == [
        compute_digests(*row) for row in rows
    ]
