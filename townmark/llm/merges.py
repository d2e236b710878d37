"""Byte-level BPE vocabularies and vectorized application of their merges to batches of words."""

import base64
import heapq
from collections import defaultdict
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from townmark.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

# Sentinel that separates words and replaces tokens merged into their left neighbour.
_NONE = -1


class Vocabulary(NamedTuple):
    """``tokens`` holds the bytes of each id. The merge of rank r joins ``parts[r]`` into id r."""

    tokens: Ragged
    byte_ids: np.ndarray
    parts: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or -1 if the pair has no merge."""
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NONE
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Recover the two ids that BPE merges into a token. Rank files list only the merged tokens."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = enumerate(pairwise(parts))
        rank, i = min(
            (ranks.get(left + right, token_rank), i) for i, (left, right) in pairs
        )
        if rank >= token_rank:
            raise ValueError(f"merges of lower rank do not lead to the token {token!r}")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def build_vocabulary(ranks: dict[bytes, int]) -> Vocabulary:
    """Build a vocabulary from a token-to-rank mapping, which must include all 256 single bytes."""
    tokens_by_id = [b""] * (max(ranks.values()) + 1)
    parts = np.full((len(tokens_by_id), 2), _NONE, np.int32)
    for token, rank in ranks.items():
        tokens_by_id[rank] = token
        if len(token) > 1:
            parts[rank] = _last_merge(token, ranks)
    merge_ranks = np.flatnonzero(parts[:, 0] != _NONE)
    keys = _pair_keys(*parts[merge_ranks].T)
    order = np.argsort(keys)
    return Vocabulary(
        tokens=Ragged.from_bytes(tokens_by_id),
        byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        parts=parts,
        pair_keys=np.append(keys[order], np.iinfo(np.int64).max),
        pair_ranks=np.append(merge_ranks[order], _NONE).astype(np.int32),
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    with open(path, "rb") as rank_file:
        entries = (line.split() for line in rank_file if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in entries}


class _PairIndex:
    """Maps each merge rank to its pair's start positions. Later merges can make entries stale."""

    def __init__(self):
        self.positions = defaultdict(list)
        self.pending = []

    def file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        order = np.flatnonzero(ranks != _NONE)
        order = order[np.argsort(ranks[order])]
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=_NONE))
        runs = pairwise([*starts.tolist(), len(ranks)])
        for rank, (start, end) in zip(ranks[starts].tolist(), runs, strict=True):
            if rank not in self.positions:
                heapq.heappush(self.pending, rank)
            self.positions[rank].append(positions[start:end])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.pending)
        return rank, np.concatenate(self.positions.pop(rank))


def _drop_overlaps(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of identical tokens, starting with the leftmost."""
    positions = np.unique(positions)
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = next_pos[positions[:-1]] != positions[1:]
    indices = np.arange(len(positions))
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def replay_merges(words: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Encode words, given as bytes, into token ids.

    All words share one doubly linked list of tokens. Merges are applied in rank order at all
    indexed positions of their pair, and only the adjacent pairs are reindexed.
    """
    separators = lengths_to_offsets(words.lengths + 1)
    tokens = np.full(separators[-1] + 1, _NONE, np.int32)
    tokens[concat_ranges(separators[:-1] + 1, words.lengths)] = vocabulary.byte_ids[
        words.values
    ]
    all_positions = np.arange(len(tokens), dtype=np.int32)
    prev_pos = all_positions - 1
    next_pos = all_positions + 1
    index = _PairIndex()
    index.file(all_positions[:-1], vocabulary.ranks_of(tokens[:-1], tokens[1:]))

    while index.pending:
        rank, positions = index.pop_lowest()
        left, right = vocabulary.parts[rank].tolist()
        positions = positions[
            (tokens[positions] == left) & (tokens[next_pos[positions]] == right)
        ]
        if len(positions) == 0:
            continue
        if left == right:
            positions = _drop_overlaps(positions, next_pos)
        right_positions = next_pos[positions]
        tokens[positions], tokens[right_positions] = rank, _NONE
        next_pos[positions] = next_pos[right_positions]
        prev_pos[next_pos[positions]] = positions
        affected = np.concatenate([prev_pos[positions], positions])
        index.file(
            affected, vocabulary.ranks_of(tokens[affected], tokens[next_pos[affected]])
        )

    remaining = np.flatnonzero(tokens != _NONE)
    return Ragged(tokens[remaining], np.searchsorted(remaining, separators))
