"""Hashed word shingle sets and the overlap bounds implied by a Jaccard similarity threshold."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from townmark.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    make_struct_array,
    text_slices,
)
from townmark.llm.batches import batch_udf
from townmark.llm.words import hash_words, ngram_hashes, window_hashes


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their shingle sets have a Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be 1 to 100 percent"
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles a set must share with any matching set."""
        return -(-sizes * self.percent // 100)

    def links(
        self, overlaps: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * overlaps >= self.percent * (sizes + other_sizes - overlaps)

    def _head_margin(self, sizes: np.ndarray) -> np.ndarray:
        return np.minimum(
            self.least_overlap(sizes), sizes - self.least_overlap(sizes) + 2
        )

    def head_length(self, sizes: np.ndarray) -> np.ndarray:
        """Return the length of each set's head (its lowest hashes).

        This is the maximum number of its shingles that a matching set can lack, plus a margin.
        """
        return sizes - self.least_overlap(sizes) + self._head_margin(sizes)

    def head_allowance(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of shingles unique to a set's head if the set has a match.

        For two matching sets, the head that ends first shares at least its margin with the other.
        The margin is non-decreasing in set size, so the smallest possible match gives a safe bound.
        """
        return self.head_length(sizes) - self._head_margin(self.least_overlap(sizes))


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's distinct shingles in ascending order. Only ASCII letters are lowercased.

    A text with fewer than ``shingle_words`` words becomes one shingle, and a blank text has none.
    """
    word_hashes = hash_words(pc.ascii_lower(texts))
    sets = []
    for row, shingles in zip(
        word_hashes.rows(), ngram_hashes(word_hashes, shingle_words).rows(), strict=True
    ):
        sorted_hashes = np.sort(
            (shingles if len(shingles) else window_hashes(row, len(row))).view("i8")
        )
        is_first = np.ones(len(sorted_hashes), bool)
        is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        sets.append(sorted_hashes[is_first])
    return Ragged(
        np.concatenate(sets), lengths_to_offsets([len(shingles) for shingles in sets])
    )


def shingle(text: Column | str, similarity: Similarity, length_fn: Callable) -> Column:
    """Return a struct of set_id (a content hash), size, head allowance and the lowest shingles.

    ``length_fn`` maps set sizes to the number of shingles to keep from each set.
    """

    @batch_udf("set_id long, size long, allowance long, shingles array<long>")
    def shingle_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            sets = shingle_sets(texts, similarity.shingle_words)
            ids = np.fromiter(map(xxhash.xxh3_64_intdigest, sets.rows()), np.uint64)
            yield make_struct_array(
                set_id=ids.view(np.int64),
                size=sets.lengths,
                allowance=similarity.head_allowance(sets.lengths),
                shingles=sets.heads(length_fn(sets.lengths)).to_lists(),
            )

    # Mark as nondeterministic so the optimizer does not rerun the UDF for an inferred filter.
    return shingle_texts.asNondeterministic()(text)
