"""Synthetic PII training examples for an unlabelled corpus.

Corpus passages are labelled with the regex patterns. Random PII is then injected, including formats
that the patterns miss, along with similar-looking hard negatives.
"""

import random
import re
import string
from collections.abc import Sequence

from townmark.llm.pii_patterns import CARD, EMAIL, IP, PHONE, find_pattern_spans
from townmark.llm.spans import Example, Span

# PII formats. In all templates, 9 is a digit, W a word, T a top-level domain, N a number up to
# 255, H a hexadecimal string and X any printable characters.
PII_TEMPLATES = {
    EMAIL: (
        *("W@W.T", "W.W@W.T", "W.99@W9.W.T", "W_W9@W-W.T", "W+W@W.W.T"),
        *("W[at]W.T", "W(at)W(dot)T", "W.W [at] W [dot] T"),
    ),
    IP: ("N.N.N.N",),
    CARD: (
        *("9999999999999999", "999999999999999"),
        *("9999 9999 9999 9999", "9999-9999-9999-9999", "9999 999999 99999"),
    ),
    PHONE: (
        *("+9 (999) 999-9999", "+99 99 9999 9999", "+9-999-999-9999", "+99999999999"),
        *("(999) 999-9999", "999-999-9999"),
    ),
}

# Non-PII formats: numbers, prices, dates, versions, digests, URLs, handles and noise.
HARD_NEGATIVE_TEMPLATES = (
    *("9", "99", "9999", "999999", "99999999", "(9999)", "+99", "9999-9999", "99%"),
    *("$9,999.99", "999,999,999", "9.999999", "9999-99-99", "99/99/9999", "99:99:99"),
    *("9.9.", "v9.99.9", "99.99.9999", "W99", "H", '"H"', 'W = "H"'),
    *(
        "W.W.T",
        "https://W.T/W/9999",
        "@W",
        "W @ W",
        "W.W(W)",
        "[W]",
        "(W)",
        "at W",
        "X",
        "X X",
    ),
)

_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")


def _fill_template(template: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    generators = {
        "9": lambda: rng.choice(string.digits),
        "W": lambda: random_string(string.ascii_lowercase, 1, 11),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        "N": lambda: str(rng.randrange(rng.choice((10, 256, 256, 256)))),
        "H": lambda: random_string("0123456789abcdef", 16, 40),
        "X": lambda: random_string(string.printable, 1, 20),
    }
    return re.sub("[9WTNHX]", lambda match: generators[match[0]](), template)


def _sample_words(passages: Sequence[list[str]], rng: random.Random) -> str:
    if not passages or rng.random() < 0.1:
        return _fill_template("W W, W. W", rng).capitalize()
    words = rng.choice(passages)
    start = rng.randrange(len(words))
    return " ".join(words[start : start + rng.randint(1, 8)])


def _generate_example(passages: Sequence[list[str]], rng: random.Random) -> Example:
    text, spans = "", []
    for _ in range(rng.randint(1, 16)):
        if text:
            text += rng.choices((" ", "\n", ", ", ". ", ": "), (12, 1, 1, 1, 1))[0]
        draw = rng.random()
        if draw < 0.3:
            kind = rng.choices(list(PII_TEMPLATES), (3, 2, 2, 3))[0]
            segment = _fill_template(rng.choice(PII_TEMPLATES[kind]), rng)
            segment_spans = [Span(0, len(segment), kind)]
        else:
            segment = (
                _fill_template(rng.choice(HARD_NEGATIVE_TEMPLATES), rng)
                if draw < 0.6
                else _sample_words(passages, rng)
            )
            segment_spans = find_pattern_spans(segment)
        spans += [
            Span(start + len(text), end + len(text), kind)
            for start, end, kind in segment_spans
        ]
        text += segment
    return Example(text + rng.choice(("", ".")), spans)


def generate_synthetic_examples(
    passages: Sequence[str], n_examples: int, seed: int = 0
) -> list[Example]:
    """Generate examples mixing corpus words, hard negatives and PII, with the PII spans labelled."""
    rng = random.Random(seed)
    tokenized_passages = [passage.split(" ") for passage in passages]
    return [_generate_example(tokenized_passages, rng) for _ in range(n_examples)]
