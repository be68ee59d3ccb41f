"""Linear-time detection of email addresses, IP addresses, card numbers and phone numbers.

Matches of each type are leftmost and non-overlapping. A match that fails validation is discarded and not rescanned.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_TYPES = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = (string.ascii_letters + string.digits + "._%+-").encode()
_EMAIL_DOMAIN_PATTERN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind is only an optimisation: if no address starts at a run's first digit, none starts at a later one.
_IP_PATTERN = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_SEPARATORS = b"+ ().-"
_LUHN_DOUBLING_TABLE = bytes.maketrans(b"0123456789", b"0246813579")


class Mention(NamedTuple):
    """A detected entity's type (``kind``) and its start and end byte offsets."""

    kind: str
    start: int
    end: int


def _find_emails(text: bytes) -> Iterator[Mention]:
    """Find emails by scanning backwards from each domain; a forward scan would be quadratic in word length."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Mention("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else start


def _is_ip(match: bytes) -> bool:
    octets = (octet.lstrip(b"0") for octet in match.split(b"."))
    return all((len(octet), octet) <= (3, b"255") for octet in octets)


def _is_card(match: bytes) -> bool:
    digits = match.translate(None, _SEPARATORS)
    luhn_digits = digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLING_TABLE)
    return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits.decode())) % 10 == 0


def _is_phone(match: bytes) -> bool:
    return 9 <= len(match.translate(None, _SEPARATORS)) <= 15


def find_identifiers(text: bytes) -> list[Mention]:
    """Return the identifiers in UTF-8 text, grouped by type. Identifiers of different types may overlap."""
    mentions = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        mentions += [
            Mention(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return mentions


def canonical_entity_name(text: bytes, mention: Mention) -> str:
    """Return a normalised name shared by all formatting variants of the same entity."""
    value = text[mention.start : mention.end]
    if mention.kind in ("card", "phone"):
        value = value.translate(None, _SEPARATORS)
    return f"{mention.kind}:{value.decode().lower()}"
