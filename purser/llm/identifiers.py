"""Detectors for direct identifiers (PII): email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from purser.llm.words import TokenizedTexts


@dataclass(frozen=True)
class Detector:
    """Detects the leftmost, non-overlapping matches of an ASCII ``pattern`` for which ``identity`` returns a value.

    That value is the identifier's normalized form. ``clue`` is a cheap RE2 prefilter that must match every text
    containing a valid match. A ``fallback`` detector skips matches already fully covered by earlier detectors.
    """

    kind: str
    pattern: bytes
    clue: str
    identity: Callable[[bytes], bytes | None]
    placeholder: str
    fallback: bool = False


class Mention(NamedTuple):
    """An identifier found in the text at index ``row``, with byte offsets into ``TokenizedTexts.data``."""

    row: int
    start: int
    end: int
    detector: Detector
    identity: bytes


def _extract_digits(match: bytes) -> bytes:
    return re.sub(rb"[^0-9]", b"", match)


def _normalize_email(match: bytes) -> bytes | None:
    return match.lower() if b"@" in match else None


def _normalize_ip_address(match: bytes) -> bytes | None:
    octets = [octet.lstrip(b"0") or b"0" for octet in match.split(b".")]
    return (
        b".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalize_card(match: bytes) -> bytes | None:
    digits = _extract_digits(match)
    if not 13 <= len(digits) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod((digit - ord("0")) << i % 2, 10))
        for i, digit in enumerate(reversed(digits))
    )
    return digits if luhn_sum % 10 == 0 else None


def _normalize_phone(match: bytes) -> bytes | None:
    digits = _extract_digits(match)
    return digits if 9 <= len(digits) <= 15 else None


_CARD_PREFILTER_PATTERN = r"[0-9]([ -]?[0-9]){12}"
# These patterns never retry inside a character run that failed to match, so they run in linear time on any input.
BASE_DETECTORS = (
    Detector(
        "email",
        rb"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        "@",
        _normalize_email,
        "[EMAIL]",
    ),
    Detector(
        "ip",
        rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9](\.[0-9]+){3}",
        _normalize_ip_address,
        "[IP]",
    ),
    Detector(
        "card",
        rb"[0-9](?:[ -]?[0-9])++",
        _CARD_PREFILTER_PATTERN,
        _normalize_card,
        "[CARD]",
    ),
    Detector(
        "phone", rb"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _normalize_phone, "[PHONE]"
    ),
)
# The base patterns greedily consume an adjacent number and then fail validation; these match common digit groupings.
_GROUPED_CARD_PATTERN = (
    rb"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
)
_GROUPED_PHONE_PATTERN = rb"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])"
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "grouped_card",
        _GROUPED_CARD_PATTERN,
        _CARD_PREFILTER_PATTERN,
        _normalize_card,
        "[CARD]",
        fallback=True,
    ),
    Detector(
        "grouped_phone",
        _GROUPED_PHONE_PATTERN,
        r"\([0-9]{3}\)",
        _normalize_phone,
        "[PHONE]",
        fallback=True,
    ),
)


def find_candidate_rows(texts: pa.Array, detectors: Sequence[Detector]) -> np.ndarray:
    """Return the indices of the texts that match any detector's prefilter and so may contain a mention."""
    prefilter_pattern = "|".join(f"(?:{detector.clue})" for detector in detectors)
    is_candidate = pc.match_substring_regex(
        texts.cast(pa.binary()), prefilter_pattern
    ).fill_null(False)
    return np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False))


def mentions(
    texts: pa.Array, tokenized: TokenizedTexts, detectors: Sequence[Detector]
) -> Iterator[Mention]:
    """Yield all mentions, ordered by row, detector and start offset. ``tokenized`` must be built from ``texts``."""
    for row in find_candidate_rows(texts, detectors).tolist():
        text_start, next_start = tokenized.text_starts[row : row + 2].tolist()
        text = tokenized.data[text_start : next_start - 1]
        covered = bytearray(len(text))
        for detector in detectors:
            for match in re.finditer(detector.pattern, text):
                start, end = match.span()
                identity = detector.identity(match[0])
                if identity and not (detector.fallback and all(covered[start:end])):
                    covered[start:end] = b"\1" * (end - start)
                    yield Mention(
                        row, text_start + start, text_start + end, detector, identity
                    )
