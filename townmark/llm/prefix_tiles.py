"""The grouped prefix join (Bouros, Ge and Mamoulis, 2012) between two blocks of shingle sets."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from townmark.llm.arrays import Ragged
from townmark.llm.shingles import Similarity

LINKS_SCHEMA = "set_id long, root long, links long"
NO_CLIQUE = 0

_STRIP_COLUMNS = 512


class _JoinSide(NamedTuple):
    """One side of a tile join: the sets from one block and their prefix groups."""

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    cliques: np.ndarray
    shingles: Ragged
    group_of: np.ndarray
    group_sizes: np.ndarray
    group_prefixes: Ragged


def _build_join_side(sets: pa.Table) -> _JoinSide:
    columns = "set_id", "size", "copies", "clique", "group_id", "prefix_length"
    ids, sizes, copies, cliques, group_ids, prefix_lengths = (
        sets[c].to_numpy() for c in columns
    )
    shingles = Ragged.from_lists(sets["shingles"])
    _, first_indices, group_indices = np.unique(
        group_ids, return_index=True, return_inverse=True
    )
    prefixes = shingles.heads(prefix_lengths).take(first_indices)
    return _JoinSide(
        ids,
        sizes,
        copies,
        cliques,
        shingles,
        group_indices,
        sizes[first_indices],
        prefixes,
    )


def _iter_column_strips(
    rows: np.ndarray, columns: np.ndarray, n_columns: int
) -> Iterator[tuple]:
    """Yield (non-empty row indices, dense submatrix) per column strip of a sparse binary matrix."""
    order = np.argsort(columns, kind="stable")
    strip_starts = np.arange(0, n_columns + _STRIP_COLUMNS, _STRIP_COLUMNS)
    for entries in Ragged(order, np.searchsorted(columns[order], strip_starts)).rows():
        nonempty_rows, local_rows = np.unique(rows[entries], return_inverse=True)
        strip = np.zeros((len(nonempty_rows), _STRIP_COLUMNS), np.float32)
        strip[local_rows, columns[entries] % _STRIP_COLUMNS] = 1
        yield nonempty_rows, strip


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets.

    Values are dictionary-encoded in order of first appearance, so most strips of the matrix
    product have few rows.
    """
    encoded = pa.array(left.values).dictionary_encode()
    n_columns = len(encoded.dictionary)
    right_columns = (
        pc.index_in(right.values, encoded.dictionary).fill_null(-1).to_numpy()
    )
    counts = np.zeros((left.n_rows, right.n_rows), np.int64)
    for (left_rows, left_strip), (right_rows, right_strip) in zip(
        _iter_column_strips(left.owners(), encoded.indices.to_numpy(), n_columns),
        _iter_column_strips(right.owners(), right_columns, n_columns),
        strict=True,
    ):
        counts[np.ix_(left_rows, right_rows)] += (left_strip @ right_strip.T).astype(
            np.int64
        )
    return counts


def _filter_group_pairs(
    left: _JoinSide, right: _JoinSide, similarity: Similarity
) -> np.ndarray:
    """Return a mask of the group pairs that pass the prefix, length and positional filters.

    Overlap outside the prefixes is bounded by the suffix of the set whose prefix ends first.
    """
    left_sizes = left.group_sizes[:, None]
    right_sizes = right.group_sizes[None, :]
    prefix_overlap = intersection_sizes(left.group_prefixes, right.group_prefixes)
    max_suffix = similarity.least_overlap(np.maximum(left_sizes, right_sizes)) - 1
    max_overlap = np.minimum(
        prefix_overlap + max_suffix, np.minimum(left_sizes, right_sizes)
    )
    return (prefix_overlap > 0) & similarity.links(max_overlap, left_sizes, right_sizes)


def _find_matching_pairs(
    left: _JoinSide, right: _JoinSide, similarity: Similarity
) -> tuple:
    """Expand and verify candidate group pairs, returning the matching left and right set indices."""
    candidates = _filter_group_pairs(left, right, similarity)[
        np.ix_(left.group_of, right.group_of)
    ]
    candidates &= left.ids[:, None] != right.ids[None, :]
    candidates &= (left.cliques[:, None] != right.cliques) | (
        right.cliques == NO_CLIQUE
    )
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    overlaps = intersection_sizes(
        left.shingles.take(rows), right.shingles.take(columns)
    )
    verified = similarity.links(
        overlaps, left.sizes[rows, None], right.sizes[None, columns]
    )
    match_rows, match_columns = np.nonzero(verified & candidates[np.ix_(rows, columns)])
    return rows[match_rows], columns[match_columns]


def _component_roots(
    n_nodes: int, nodes: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Return the minimum node of each node's connected component. Edges must be symmetric."""
    roots = np.arange(n_nodes)
    while (roots[nodes] != roots[neighbours]).any():
        np.minimum.at(roots, roots[nodes], roots[neighbours])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def join_tile(sets: pa.Table, similarity: Similarity) -> pa.Table:
    """Return each matched set's matching document count and minimum connected set id in the tile.

    Pairs are aggregated within the tile, so n near-duplicates produce only n rows.
    """
    left = _build_join_side(sets.filter(pc.field("block") == pc.field("low_block")))
    right = _build_join_side(sets.filter(pc.field("block") == pc.field("high_block")))
    left_indices, right_indices = _find_matching_pairs(left, right, similarity)
    ids = np.unique(sets["set_id"].to_numpy())
    nodes = np.searchsorted(ids, left.ids)[left_indices]
    neighbours = np.searchsorted(ids, right.ids)[right_indices]
    copies = right.copies[right_indices]
    if sets["low_block"][0] != sets["high_block"][0]:
        nodes, neighbours = np.append(nodes, neighbours), np.append(neighbours, nodes)
        copies = np.append(copies, left.copies[left_indices])
    match_counts = np.bincount(nodes, copies, len(ids)).astype(np.int64)
    roots = ids[_component_roots(len(ids), nodes, neighbours)]
    return pa.table({"set_id": ids, "root": roots, "links": match_counts}).filter(
        match_counts > 0
    )
