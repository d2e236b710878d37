"""Vectorized tokenization and 64-bit hashing of words and n-grams for batches of texts."""

import string

import numpy as np
import pyarrow as pa
import xxhash

from townmark.llm.arrays import Ragged, as_objects, lengths_to_offsets, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE, _LETTER, _PUNCTUATION = range(3)


def split_words(
    texts: pa.Array, part_punctuation: bool = False
) -> tuple[Ragged, pa.Array]:
    """Tokenize texts, returning each text's vocabulary indices and the vocabulary as bytes.

    Words are delimited by ASCII whitespace. With ``part_punctuation``, each run of ASCII
    punctuation is a separate token.
    """
    class_lookup = np.full(256, _LETTER, np.uint8)
    class_lookup[list(string.whitespace.encode())] = _SPACE
    if part_punctuation:
        class_lookup[list(string.punctuation.encode())] = _PUNCTUATION
    text_bytes = Ragged.from_texts(texts)
    byte_classes = class_lookup.take(text_bytes.values)
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] != _SPACE
    words = (
        Ragged(text_bytes.values, boundaries)
        .to_binary()
        .filter(is_word)
        .dictionary_encode()
    )
    offsets = np.searchsorted(boundaries[:-1][is_word], text_bytes.offsets)
    return Ragged(words.indices.to_numpy(), offsets), words.dictionary


def hash_words(texts: pa.Array, part_punctuation: bool = False) -> Ragged:
    words, vocabulary = split_words(texts, part_punctuation)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_objects(vocabulary)), np.uint64
    )
    return Ragged(hashes[words.values], words.offsets)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each input bit affects all output bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` consecutive hashes."""
    windows = hashes
    for shift in range(1, width):
        windows = mix_hashes(windows[:-1]) + hashes[shift:]
    return windows


def ngram_hashes(tokens: Ragged, width: int) -> Ragged:
    """Return each row's n-gram hashes in order. Rows shorter than ``width`` have none."""
    counts = np.maximum(tokens.lengths - width + 1, 0)
    ngram_starts = concat_ranges(tokens.offsets[:-1], counts)
    return Ragged(
        window_hashes(tokens.values, width)[ngram_starts], lengths_to_offsets(counts)
    )
