"""Regex-based PII detection for emails, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable

Span = tuple[str, int, int]

# Every valid match contains one of these characters, so texts without any can be skipped.
PREFILTER_PATTERN = "[0-9@]"


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_email(match: re.Match) -> bool:
    return bool(match[1])


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in match[0].split("."))
    return bool(match[1]) and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# In the email and IP patterns, everything after the leading run is optional and validated later.
# An invalid run is therefore consumed once instead of being rescanned from each of its characters.
PATTERNS: dict[str, tuple[re.Pattern, Callable[[re.Match], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?"),
        _is_email,
    ),
    "ip": (re.compile(r"[0-9]+((?:\.[0-9]+){3})?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return `(kind, start, end)` for each pattern's valid leftmost matches, grouped by kind."""
    return [
        (kind, *match.span())
        for kind, (pattern, validator) in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in filter(validator, pattern.finditer(text))
    ]
