"""Regex-based PII detection for email addresses, IPv4 addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = frozenset(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The second alternative consumes digit runs that do not start an address, to avoid retrying from every digit.
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+|[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMERIC_CANDIDATE = re.compile(r"[+0-9][+\x20().0-9-]{6,}")
_DOUBLED_DIGIT_SUM = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def find_patterns(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for the leftmost non-overlapping matches of each kind that pass validation.

    IP octets must be at most 255, card numbers must have 12 to 19 digits and pass the Luhn check, and phone numbers
    must have 9 to 15 digits. Invalid matches are discarded entirely. Matches of different kinds may overlap.
    """
    yield from (("email", *span) for span in _find_emails(text))
    for candidate in _NUMERIC_CANDIDATE.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            yield from (
                (kind, *m.span())
                for m in pattern.finditer(text, *candidate.span())
                if is_valid(m[0])
            )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning outwards from each ``@``, which avoids quadratic time on long words."""
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(_DOUBLED_DIGIT_SUM[d] for d in digits[1::2])) % 10
        == 0
    )


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
