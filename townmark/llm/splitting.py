"""Pre-tokenization: split text into the words that BPE encodes independently.

``tiktoken`` classifies characters using Unicode 16, while the ``regex`` module uses a newer version.
To produce the same token ids, newer letters and numbers are treated as unassigned when splitting.
"""

import re
from collections.abc import Callable

import regex

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of the letters and numbers added after Unicode 16.
_NEWER_UNICODE_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# Not classified as a letter, number or whitespace.
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def _newer_unicode_pattern() -> re.Pattern:
    """Compile a regex for the newer code points, with a range check first to fail fast."""
    char_class = re.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_CODE_POINTS
    )
    return re.compile(f"[{char_class[0]}-{char_class[-1]}](?<=[{char_class}])")


def word_splitter(pattern: str = SPLIT_PATTERN) -> Callable[[str], list[str]]:
    """Return a function that finds all matches of ``pattern``, which must have no capture groups."""
    word_pattern = regex.compile(pattern)
    newer_char_pattern = _newer_unicode_pattern()

    def split(text: str) -> list[str]:
        if text.isascii() or not newer_char_pattern.search(text):
            return word_pattern.findall(text, concurrent=False)
        matches = word_pattern.finditer(
            newer_char_pattern.sub(_REPLACEMENT_CHAR, text), concurrent=False
        )
        return [text[match.start() : match.end()] for match in matches]

    return split
