"""Span-level training and inference for the character tagger, on texts of any length.

Each text is split into overlapping windows that are decoded independently. The spans from all
windows are then resolved into the highest-scoring non-overlapping set.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from townmark.llm import tagger
from townmark.llm.arrays import lengths_to_offsets, concat_ranges

# Each character is in the core of one window, with at least MARGIN context characters on each side.
WINDOW, MARGIN = 224, 16
_CORE_LENGTH = WINDOW - 2 * MARGIN
_WINDOWS_PER_BATCH = 512


class Span(NamedTuple):
    """A half-open range of code points, [start, end), and the index of its entity kind."""

    start: int
    end: int
    kind: int


class Example(NamedTuple):
    text: str
    spans: list[Span]


@dataclass(frozen=True)
class TrainingConfig:
    embedding: int = 7
    hidden: int = 8
    steps: int = 700
    batch_windows: int = 48
    window: int = 64
    learning_rate: float = 0.01
    seed: int = 0


def _pack_texts(texts: Sequence[str], offsets: np.ndarray) -> np.ndarray:
    """Encode the texts at the given offsets in one padded array of length ``offsets[-1]``."""
    symbols = np.full(offsets[-1], tagger.PADDING, np.uint8)
    for text, offset in zip(texts, offsets.tolist(), strict=False):
        symbols[offset : offset + len(text)] = tagger.encode_symbols(text)
    return symbols


def train(
    examples: Sequence[Example], n_kinds: int, training: TrainingConfig
) -> tagger.Network:
    """Train a tagger on random windows of the examples. Window boundaries may split spans."""
    gap = training.window // 8
    offsets = gap + lengths_to_offsets(
        [len(example.text) + gap for example in examples]
    )
    offsets[-1] += training.window
    symbols = _pack_texts([example.text for example in examples], offsets)
    tags = np.zeros(len(symbols), np.int64)
    for example, offset in zip(examples, offsets.tolist(), strict=False):
        prev_end = 0
        for start, end, kind in sorted(example.spans):
            if prev_end <= start < end <= len(example.text):
                tags[offset + start : offset + end] = 2 * kind + 2
                tags[offset + start], prev_end = 2 * kind + 1, end
    rng = np.random.default_rng(training.seed)

    def sample_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while True:
            window_starts = rng.integers(
                len(symbols) - training.window, size=training.batch_windows
            )
            indices = np.arange(training.window)[:, None] + window_starts
            yield symbols[indices], tags[indices]

    network = tagger.init_network(n_kinds, training.embedding, training.hidden, rng)
    tagger.fit(network, sample_batches(), training.steps, training.learning_rate)
    return network


def _window_spans(tags: np.ndarray, scores: np.ndarray) -> Iterator[tuple[Span, float]]:
    """Yield spans overlapping the window's core, with their mean score relative to the outside tag.

    If a span touches the window edge, the adjacent window predicts its boundary more reliably, so
    the span is truncated to overlap that window's core by one character.
    """
    relative_scores = scores[np.arange(len(tags)), tags] - scores[:, 0]
    is_continuation = (tags > 0) & (tags % 2 == 0)
    is_continuation[0] = False
    boundaries = np.append(np.flatnonzero(~is_continuation), len(tags))
    for i in np.flatnonzero(tags[boundaries[:-1]]):
        start, end = boundaries[i : i + 2].tolist()
        if end > MARGIN and start < WINDOW - MARGIN:
            bounds = start or MARGIN - 1, end if end < WINDOW else WINDOW - MARGIN + 1
            yield Span(*bounds, int(tags[start] - 1) // 2), float(
                relative_scores[start:end].mean()
            )


def resolve_overlaps(candidates: list[tuple[Span, float]]) -> list[Span]:
    """Select the highest-scoring set of disjoint spans using weighted interval scheduling.

    Overlapping spans of the same kind are one entity detected in two windows, and are merged first.
    """
    merged: list[tuple[Span, float]] = []
    for span, score in sorted(candidates, key=lambda entry: (entry[0].kind, entry[0])):
        if (
            merged
            and merged[-1][0].kind == span.kind
            and span.start < merged[-1][0].end
        ):
            prev, prev_score = merged.pop()
            span, score = prev._replace(end=max(prev.end, span.end)), max(
                score, prev_score
            )
        merged.append((span, score))
    merged.sort(key=lambda entry: entry[0].end)
    ends = [span.end for span, _ in merged]
    totals = [0.0]
    for span, score in merged:
        weight = (span.end - span.start) * np.logaddexp(0, score)
        totals.append(max(totals[-1], totals[bisect_right(ends, span.start)] + weight))
    selected, remaining = [], len(merged)
    while remaining:
        if totals[remaining] > totals[remaining - 1]:
            selected.append(merged[remaining - 1][0])
            remaining = bisect_right(ends, selected[-1].start)
        else:
            remaining -= 1
    return selected[::-1]


def find_spans(network: tagger.Network, texts: Sequence[str]) -> list[list[Span]]:
    """Return the sorted spans of each full text, independent of the other texts in the batch."""
    n_windows = np.array([-(-len(text) // _CORE_LENGTH) for text in texts], np.int64)
    text_offsets = MARGIN + lengths_to_offsets(n_windows * _CORE_LENGTH + MARGIN)
    symbols = _pack_texts(texts, text_offsets)
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    window_offsets = (
        concat_ranges(np.zeros_like(n_windows), n_windows) * _CORE_LENGTH - MARGIN
    )
    window_starts = text_offsets[text_indices] + window_offsets
    candidates = defaultdict(list)
    for batch_start in range(0, len(window_starts), _WINDOWS_PER_BATCH):
        indices = (
            np.arange(WINDOW)[:, None]
            + window_starts[batch_start : batch_start + _WINDOWS_PER_BATCH]
        )
        tags, scores = tagger.decode(network, symbols[indices])
        for window in np.flatnonzero(tags.any(axis=0)):
            text_idx, offset = int(text_indices[batch_start + window]), int(
                window_offsets[batch_start + window]
            )
            for (start, end, kind), score in _window_spans(
                tags[:, window], scores[:, :, window]
            ):
                span = Span(
                    max(start + offset, 0),
                    min(end + offset, len(texts[text_idx])),
                    kind,
                )
                if span.start < span.end:
                    candidates[text_idx].append((span, score))
    return [
        resolve_overlaps(candidates[text_idx]) if text_idx in candidates else []
        for text_idx in range(len(texts))
    ]
