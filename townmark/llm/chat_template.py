"""Apply the chat template at the token id level.

A conversation is formatted as ``<s><<SYS>>...<</SYS>>[INST]...[/INST][REPLY]...</s>``. Custom
roles use ``[ROLE]name[/ROLE]...[END]``. Each text is encoded separately and control tokens are
inserted as reserved ids, so no token spans a boundary and no text can produce a control id.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from townmark.llm.arrays import Ragged, lengths_to_offsets
from townmark.llm.merges import Vocabulary

# Control tokens in id order. Their ids start after the last vocabulary id.
CONTROL_TOKENS = (
    *("<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]"),
    *("[REPLY]", "[ROLE]", "[/ROLE]", "[END]"),
)
BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_MARK = "[ROLE]"
OTHER_MARKS = ("[/ROLE]", "[END]")
TRAINED_ROLE = "assistant"

_NEEDS_ESCAPE = re.compile(
    "|".join(
        [
            r"\\",
            *(
                f"{re.escape(token[0])}(?={re.escape(token[1:])})"
                for token in CONTROL_TOKENS
            ),
        ]
    )
)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Add a backslash after each backslash and after the first character of each control token."""
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class Layout(NamedTuple):
    """Sequences as rows of pieces, which index into ``CONTROL_TOKENS`` followed by ``segments``."""

    segments: list[str]
    pieces: Ragged
    is_trained: np.ndarray


def build_layout(sequences: Sequence[Sequence[tuple[str, str]]]) -> Layout:
    """Build the template layout for sequences of (role, text) turns."""
    segments = []
    pieces = []
    loss_indices = []
    offsets = [0]

    def add_segment(text: str) -> int:
        segments.append(escape(text))
        return len(CONTROL_TOKENS) + len(segments) - 1

    for turns in sequences:
        pieces.append(CONTROL_TOKENS.index(BOS_TOKEN))
        for role, text in turns:
            if role not in ROLE_DELIMITERS:
                pieces += [CONTROL_TOKENS.index(ROLE_MARK), add_segment(role)]
            opening, closing = map(
                CONTROL_TOKENS.index, ROLE_DELIMITERS.get(role, OTHER_MARKS)
            )
            pieces += [opening, add_segment(text), closing]
            if role == TRAINED_ROLE:
                loss_indices.append(len(pieces) - 2)
        offsets.append(len(pieces))
    is_trained = np.isin(np.arange(len(pieces)), loss_indices)
    return Layout(segments, Ragged(np.array(pieces), np.array(offsets)), is_trained)


def assemble(
    layout: Layout, segment_ids: Ragged, first_reserved_id: int, train_on_end: bool
) -> tuple[Ragged, Ragged]:
    """Assemble each sequence's token ids and loss mask from the encoded segments."""
    reserved_ids = first_reserved_id + np.arange(len(CONTROL_TOKENS), dtype=np.int32)
    id_lookup = Ragged(reserved_ids, np.arange(len(CONTROL_TOKENS) + 1)).followed_by(
        segment_ids
    )
    ids = layout.pieces.expand(id_lookup)
    # Compute each piece's token offset, then fill the mask with a prefix sum of +1/-1 deltas.
    offsets = lengths_to_offsets(id_lookup.lengths[layout.pieces.values])
    loss_indices = np.flatnonzero(layout.is_trained)
    mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
    mask_deltas[offsets[loss_indices]] += 1
    mask_deltas[offsets[loss_indices + 1 + train_on_end]] -= 1
    return ids, Ragged(np.cumsum(mask_deltas[:-1]) > 0, ids.offsets)


def spellings(vocabulary: Vocabulary) -> Ragged:
    """Return the bytes for every token id, including the reserved ids."""
    return vocabulary.tokens.followed_by(
        Ragged.from_bytes([token.encode() for token in CONTROL_TOKENS])
    )


_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_TOKENS))})")
_ROLE_BY_START_TOKEN = {
    start_token: role for role, (start_token, _) in ROLE_DELIMITERS.items()
}


def parse(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield (role, text) for each turn of a decoded sequence."""
    _, *parts = _CONTROL_PATTERN.split(formatted_text)
    custom_role = ""
    for control_token, text in zip(parts[::2], map(unescape, parts[1::2]), strict=True):
        if control_token == ROLE_MARK:
            custom_role = text
        elif control_token == OTHER_MARKS[0] or control_token in _ROLE_BY_START_TOKEN:
            yield _ROLE_BY_START_TOKEN.get(control_token, custom_role), text
