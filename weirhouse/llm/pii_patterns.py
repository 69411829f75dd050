"""Detect PII in linear time using regex patterns and validators."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile("[^0-9]+")


class Span(NamedTuple):
    """A labeled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return _NON_DIGIT_PATTERN.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, sorted by start and kind.

    Matches of the same kind never overlap, and text inside a rejected match is not rescanned.
    """
    spans = list(_find_emails(text))
    rules = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in rules:
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from ``@``, to avoid retrying at each letter of a long word."""
    cursor = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, cursor)


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or "0") <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = extract_digits(match)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 10 <= len(extract_digits(match)) <= 15
