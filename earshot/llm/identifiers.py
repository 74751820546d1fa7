"""PII detection for direct identifiers in text: email addresses, IP addresses, payment cards and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

_NOT_DIGITS = bytes(value for value in range(256) if value not in b"0123456789")


class EntityDetector(NamedTuple):
    """Detects one entity type in UTF-8 bytes, keeping the leftmost non-overlapping matches that pass validation.

    ``cues`` is a prefilter: a text is searched only if it contains at least one of those bytes.
    """

    kind: str
    pattern: re.Pattern[bytes]
    is_valid: Callable[[bytes], bool]
    cues: bytes


class Mention(NamedTuple):
    start: int
    end: int
    kind: str


def _is_ip_address(candidate: bytes) -> bool:
    octets = [octet.lstrip(b"0") for octet in candidate.split(b".")]
    return len(octets) == 4 and all(
        (len(octet), octet) <= (3, b"255") for octet in octets
    )


def _is_card_number(candidate: bytes) -> bool:
    """Return whether the candidate has 12 to 19 digits and passes the Luhn check."""
    digits = candidate.translate(None, _NOT_DIGITS).decode()
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def _is_phone_number(candidate: bytes) -> bool:
    return 9 <= len(candidate.translate(None, _NOT_DIGITS)) <= 15


# The first two patterns also match their prefix alone, which validation then rejects. Consuming the prefix keeps
# the search linear; otherwise the regex engine would retry from each of its bytes.
_EMAIL = re.compile(rb"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_ADDRESS = re.compile(rb"[0-9][0-9]*(?:(?:\.[0-9]+){3})?")
_CARD_NUMBER = re.compile(rb"[0-9](?:[ -]?[0-9])+")
_PHONE_NUMBER = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")

DETECTORS = (
    EntityDetector("email", _EMAIL, lambda candidate: b"@" in candidate, b"@"),
    EntityDetector("ip", _IP_ADDRESS, _is_ip_address, b"0123456789"),
    EntityDetector("card", _CARD_NUMBER, _is_card_number, b"0123456789"),
    EntityDetector("phone", _PHONE_NUMBER, _is_phone_number, b"+"),
)


def build_dictionary_detector(entity_type: str, terms: Iterable[str]) -> EntityDetector:
    """Build a detector that matches known terms, such as names or diagnoses, as whole words, ignoring ASCII case."""
    longest_first = sorted((term.encode() for term in terms), key=len, reverse=True)
    pattern = rb"(?i)(?<![0-9a-z\x80-\xFF])(?:%b)(?![0-9a-z\x80-\xFF])" % b"|".join(
        map(re.escape, longest_first)
    )
    first_bytes = b"".join(term[:1] for term in longest_first)
    return EntityDetector(
        entity_type,
        re.compile(pattern),
        bool,
        bytes({*first_bytes.lower(), *first_bytes.upper()}),
    )


def find_mentions(
    text: bytes, detectors: Sequence[EntityDetector] = DETECTORS
) -> list[Mention]:
    """Return all entity byte spans, sorted by start offset and then detector order. Different types may overlap."""
    mentions = [
        Mention(*match.span(), detector.kind)
        for detector in detectors
        if any(cue in text for cue in detector.cues)
        for match in detector.pattern.finditer(text)
        if detector.is_valid(match[0])
    ]
    return sorted(mentions, key=lambda mention: mention.start)
