"""Byte-level BPE encoding and decoding of a text column.

Each task deduplicates the words of many thousands of documents, applies the merges once to the
distinct words, then encodes the documents by lookup. Deduplicating across tasks as well would
shuffle every word of the corpus twice, which costs far more than the merges it saves.
"""

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8

from townmark.llm.arrays import (
    SLICE_BYTES,
    Ragged,
    as_objects,
    split_by_size,
    text_slices,
)
from townmark.llm.batches import batch_udf
from townmark.llm.merges import Vocabulary, build_vocabulary, read_ranks, replay_merges
from townmark.llm.sharing import share
from townmark.llm.splitting import SPLIT_PATTERN, word_splitter

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Apply the merges once a task's buffer reaches either the distinct or the total word threshold.
REPLAY_DISTINCT_WORDS = 200_000
REPLAY_WORDS = 8_000_000


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``.tiktoken`` rank file; by default the multilingual one in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    return build_vocabulary(read_ranks(path))


def _dictionary_encode_words(
    slices: Iterator[Iterable[str]], pattern: str
) -> tuple[Ragged, list[Ragged]]:
    """Consume the next slices and return their distinct words and their texts as word indices."""
    split = word_splitter(pattern)
    word_to_index = defaultdict(count().__next__)
    encoded_slices = []
    n_words = 0
    for texts in slices:
        word_indices, offsets = [], [0]
        for text in texts:
            word_indices += map(word_to_index.__getitem__, split(text))
            offsets.append(len(word_indices))
        encoded_slices.append(
            Ragged(np.array(word_indices, np.int32), np.array(offsets))
        )
        n_words += len(word_indices)
        if len(word_to_index) >= REPLAY_DISTINCT_WORDS or n_words >= REPLAY_WORDS:
            break
    return Ragged.from_bytes([word.encode() for word in word_to_index]), encoded_slices


def encode_slices(
    slices: Iterable[Iterable[str]],
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
) -> Iterator[Ragged]:
    """Yield the token ids for each slice, with one row per text."""
    slices = iter(slices)
    while True:
        words, encoded_slices = _dictionary_encode_words(slices, pattern)
        if not encoded_slices:
            return
        token_ids_by_word = replay_merges(words, vocabulary)
        yield from (
            word_indices.expand(token_ids_by_word) for word_indices in encoded_slices
        )


def decode_ids(ids: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Decode each row of token ids to bytes."""
    if ((ids.values < 0) | ~(ids.values < vocabulary.tokens.n_rows)).any():
        raise ValueError("an id is not in the vocabulary")
    return ids.expand(vocabulary.tokens)


class Tokenizer:
    """Column functions that encode and decode with a vocabulary sent to each executor once.

    They return one value per row, identical for duplicate rows, and leave other columns unchanged.
    """

    def __init__(
        self, spark: SparkSession, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
    ):
        self.size = vocabulary.tokens.n_rows
        self.vocabulary = share(spark, vocabulary)
        self.pattern = pattern

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids without truncation. Null or empty text gives an empty array.

        There are no special tokens: their strings are encoded like any other text. Invalid
        UTF-8 bytes are read as replacement characters.
        """
        get_vocabulary = self.vocabulary
        pattern = self.pattern

        @batch_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            slices = map(as_objects, text_slices(batches))
            return map(
                Ragged.to_lists, encode_slices(slices, get_vocabulary(), pattern)
            )

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
        return encode_texts.asNondeterministic()(make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null gives empty bytes; an unknown id raises an error."""
        get_vocabulary = self.vocabulary

        @batch_udf("binary")
        def decode_arrays(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = get_vocabulary()
            for batch in batches:
                for rows in split_by_size(
                    Ragged.from_lists(batch).lengths, SLICE_BYTES // 4
                ):
                    yield decode_ids(
                        Ragged.from_lists(batch[rows]), vocabulary
                    ).to_binary()

        return decode_arrays(ids)
