"""Regex rules for structured PII. Each runs in linear time, even on long runs of digits or letters.

Matches of one kind are leftmost and non-overlapping. A match that fails validation is dropped, not retried at a later
offset.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

from stallwise.llm.spans import Span

PII_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def match_rules(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers."""
    spans = [("email", start, end) for start, end in _find_emails(text)]
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span[1])


def is_valid_match(kind: str, found: str) -> bool:
    """Check that the digits of an IP, card or phone match are valid, whatever the separators. Other kinds pass."""
    if kind == "ip":
        octets = re.findall("[0-9]+", found)
        return len(octets) == 4 and _is_ip(".".join(octets))
    return {"card": _is_card, "phone": _is_phone}.get(kind, bool)(found)


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets, anchoring on the @. Matching the local part first would retry at every letter."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdecimal()]


def _is_ip(found: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in found.split(".")
    )


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15
