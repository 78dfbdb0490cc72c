"""Test secret scanning against a full-text regex reference implementation. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

from stallwise.llm import __main__ as command_line
from stallwise.llm.queries import scan_secrets
from stallwise.llm.secret_scan import (
    BASE58,
    BASE62,
    GENERIC_RULES,
    find_secrets,
    redact_secrets,
)
from tests.helpers import records, values
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A key of 32 identical bytes with a valid Bech32 checksum.
AGE_KEY = "AGE-SECRET-KEY-1GFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPQ4EGAEX"


def find_secret_spans_reference(text: str | None) -> tuple:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


def test_prefilter_has_no_false_negatives_on_random_and_edge_case_texts(spark):
    fragments = "token PassWord passwd secreT api_key APIKEY AKIA akia = : ' \" 0123abcd deadBEEF ffffffffff ZZZZZZZ"
    rng, fragments = random.Random(1), [
        *fragments.split(),
        "é",
        "🙂",
        "ſecret",
        " ",
        "=",
        "\n",
    ]
    rows = (
        [(n, "".join(rng.choices(fragments, k=60))) for n in range(1500)]
        + EDGE_CASE_ROWS
        + [(0, "a" * 100_000)]
    )
    expected = Counter(
        (doc_id, find_secret_spans_reference(text)) for doc_id, text in rows
    )
    assert (
        to_multiset(
            find_secrets(documents(spark, rows, ["spans"]), GENERIC_RULES),
            "doc_id",
            "spans",
        )
        == expected
    )
    assert len({span[0] for _, spans in expected for span in spans}) == 3


def test_checksummed_formats_require_valid_checksum(spark):
    body = "Made0Up0For0The0Test0Only0Zzzz"
    payload = body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)
    key = bytes.fromhex("0488ade4") + bytes(9) + b"made up for the test".ljust(65, b"!")
    wallet = encode_base_n(
        int.from_bytes(key + hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]),
        BASE58,
        111,
    )
    tokens = {
        "github_token": f"ghp_{payload}",
        "npm_token": f"npm_{payload}",
        "wallet_key": wallet,
        "age_key": AGE_KEY,
    }

    rows = [
        (n, f"é {token} {token[:20]}X{token[21:]}")
        for n, token in enumerate(tokens.values())
    ]
    expected = Counter(((kind, 2, 2 + len(token)),) for kind, token in tokens.items())
    assert to_multiset(find_secrets(documents(spark, rows)), "spans") == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_rows_and_columns(spark):
    pem_block = (
        "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----"
    )
    row_with_secrets = (0, f"🙂 token = '{'1f' * 20}' then {pem_block}.")
    redacted_df = redact_secrets(
        documents(spark, [row_with_secrets, *EDGE_CASE_ROWS], ["spans"])
    )
    expected = [(0, "🙂 [SECRET]' then [SECRET]."), *EDGE_CASE_ROWS]
    assert to_multiset(redacted_df) == Counter((*row, "extra") for row in expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        values(find_secrets(documents(spark, [])))
        == values(redact_secrets(documents(spark, [])))
        == []
    )


def test_report_has_counts_and_digest_for_each_document(spark, sample, sample_rows):
    report = {row.pop("doc_id"): row for row in records(scan_secrets(spark, sample))}
    assert len(report) == len(sample_rows) and any(
        row["spans"] for row in report.values()
    )
    for doc_id, text in sample_rows:
        spans = find_secret_spans_reference(text)
        spans_str = ",".join(":".join(map(str, span)) for span in spans)
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        }
        assert report[doc_id] == counts | {
            "base_sha256": hashlib.sha256(spans_str.encode()).hexdigest(),
            "spans": spans_str,
        }


def test_cli_writes_report(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["scan_secrets", sample, str(tmp_path / "report")])
    assert to_multiset(spark.read.parquet(str(tmp_path / "report"))) == to_multiset(
        scan_secrets(spark, sample)
    )
