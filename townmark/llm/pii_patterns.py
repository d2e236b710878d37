"""Regex detection and validation of PII in standard formats.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped and
its substrings are not retried. Every search runs in time linear in the text length.
"""

import re
import string
from collections.abc import Iterator

from townmark.llm.spans import Span

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(KINDS))

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(match: str) -> str:
    return re.sub("[^0-9]+", "", match)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in re.findall("[0-9]+", match)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_card(match: str) -> bool:
    digits = _digits(match)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 10 <= len(_digits(match)) <= 15


def is_plausible(kind: int, candidate: str) -> bool:
    """Validate a candidate for its PII kind. An email only needs "@" or "at" between words."""
    if kind == EMAIL:
        return re.search(r"\w\W*(@|\bat\b)\W*\w", candidate) is not None
    return {IP: _is_ip, CARD: _is_card, PHONE: _is_phone}[kind](candidate)


def _find_emails(text: str) -> Iterator[Span]:
    """Match domains, then extend left. Matching the local part first would rescan long words."""
    cursor = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        if start < domain.start():
            yield Span(start, domain.end(), EMAIL)
        cursor = domain.end() if start < domain.start() else domain.start()


def sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, span.kind))


def find_pattern_spans(text: str) -> list[Span]:
    """Return validated matches sorted by start, then kind. Different kinds may overlap."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern in (IP, _IP), (CARD, _CARD), (PHONE, _PHONE):
            matches = pattern.finditer(text)
            spans += [
                Span(*match.span(), kind)
                for match in matches
                if is_plausible(kind, match[0])
            ]
    return sort_spans(spans)
