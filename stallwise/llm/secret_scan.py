"""Credential detection and redaction.

A single Aho-Corasick pass finds the keywords that secrets start with. Each rule's regex runs only at those hits,
anchored at the keyword. Formats with an embedded checksum are reported only if it is valid. No shuffle is needed.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from stallwise.llm.batches import map_texts
from stallwise.llm.spans import SPANS_ARROW_TYPE, SPANS_TYPE, Span, redact

# Alphabets used by checksummed tokens, and the Bech32 checksum generator.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

_FOLD_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte
    for byte in bytes(range(256)).lower()
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. Every match of ``pattern`` must start with one of the ``keywords``.

    Keyword matching is case-insensitive and treats all hexadecimal digits as equivalent.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    accept: Callable[[re.Match], bool] = bool


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** power
        for power, digit in enumerate(reversed(digits))
    )


def _has_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(
        match["checksum"], BASE62
    )


def _has_base58_checksum(match: re.Match) -> bool:
    value = _decode_base_n(match[0], BASE58)
    data = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def _has_bech32_checksum(match: re.Match) -> bool:
    prefix, _, data = match[0].lower().rpartition("1")
    remainder = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ]:
        top = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            remainder ^= term * (top >> bit & 1)
    return remainder == 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    SecretRule(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18
    ),
    SecretRule("hex", ("0" * 16,), r"[0-9a-f]{16,}"),
)
_BODY_AND_CRC32 = r"(?P<body>[0-9A-Za-z]{30})(?P<checksum>[0-9A-Za-z]{6})"
FORMAT_RULES = (
    SecretRule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        rf"gh[pousr]_{_BODY_AND_CRC32}",
        _has_crc32,
    ),
    SecretRule("npm_token", ("npm_",), rf"npm_{_BODY_AND_CRC32}", _has_crc32),
    SecretRule(
        "wallet_key", ("xprv",), rf"xprv[{BASE58}]{{107}}", _has_base58_checksum
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        _has_bech32_checksum,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----[A-Za-z0-9+/=\s]+-----END \1-----",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[_fold_text(keyword)].append(rule_id)
        self.automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self.automaton.add_word(keyword, (len(keyword), rule_ids))
        self.automaton.make_automaton()

    def scan(self, text: str) -> list[Span]:
        matches, resume_at = [], [0] * len(self.rules)
        for last_index, (length, rule_ids) in self.automaton.iter(_fold_text(text)):
            start = last_index + 1 - length
            for rule_id in rule_ids:
                if start >= resume_at[rule_id] and (
                    match := self.patterns[rule_id].match(text, start)
                ):
                    resume_at[rule_id] = match.end()
                    if self.rules[rule_id].accept(match):
                        matches.append((start, rule_id, match.end()))
        return [
            (self.rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(matches)
        ]


def _fold_text(text: str) -> str:
    """Normalise text for keyword matching: one lowercase ASCII character per code point, hex digits mapped to 0."""
    return text.encode("ascii", "replace").translate(_FOLD_TABLE).decode("ascii")


def secret_spans(
    text: str | Column = "text", rules: Sequence[SecretRule] = RULES
) -> Column:
    """Return the secret spans in a text column, sorted by start offset and then by position in ``rules``.

    Matches of the same kind are leftmost and non-overlapping. A match that fails its rule's ``accept`` check is
    skipped entirely, not retried at a later offset. Matches of different kinds may overlap.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_SecretScanner(rules).scan, texts.to_pylist()), SPANS_ARROW_TYPE
        )

    return map_texts(scan, SPANS_TYPE, text)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``spans`` column of detected secrets, preserving duplicate rows. Null and empty texts have no spans."""
    return docs.withColumn("spans", secret_spans("text", rules))


def redact_secrets(
    docs: DataFrame, placeholder: str = "[SECRET]", rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Replace the secrets in ``text`` with ``placeholder``. Null text stays null."""
    return redact(
        docs, lambda texts: map(_SecretScanner(rules).scan, texts), placeholder
    )
