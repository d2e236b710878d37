"""Ragged arrays for use within a task, stored as a flat values array plus row offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of this size to keep memory usage independent of Spark's batch size.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from a numeric Arrow list column. Null lists become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            pc.list_flatten(lists).to_numpy(zero_copy_only=False),
            lengths_to_offsets(lengths),
        )

    @classmethod
    def from_texts(cls, texts: pa.Array) -> "Ragged":
        """Build from the UTF-8 bytes of an Arrow string column. Null strings become empty rows."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = encoded.buffers()
        offsets = np.frombuffer(offsets, np.int64)[encoded.offset :][: len(encoded) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def from_bytes(cls, rows: list[bytes]) -> "Ragged":
        return cls(
            np.frombuffer(b"".join(rows), np.uint8),
            lengths_to_offsets(list(map(len, rows))),
        )

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def heads(self, lengths: np.ndarray) -> "Ragged":
        """Return the first ``lengths[i]`` values of each row ``i``."""
        return Ragged(
            self.values[concat_ranges(self.offsets[:-1], lengths)],
            lengths_to_offsets(lengths),
        )

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the row of ``lookup`` at that index."""
        gathered = lookup.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.append(self.offsets[:-1], other.offsets + len(self.values))
        return Ragged(np.append(self.values, other.values), offsets)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights[value]`` over the values of each row."""
        return np.bincount(self.owners(), weights[self.values], self.n_rows).astype(
            np.float64
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Convert rows of bytes to an Arrow binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of rows with a total size of at most ``limit``. A larger row gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_slices(
    batches: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split text batches at row boundaries into size-limited slices. Nulls become empty strings."""
    for texts in batches:
        for rows in split_by_size(
            pc.binary_length(texts).fill_null(0).to_numpy(), limit
        ):
            yield texts[rows].fill_null("")


def as_objects(column: pa.Array) -> np.ndarray:
    """Convert Arrow strings or bytes to Python objects, several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False)


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
