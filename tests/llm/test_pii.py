"""Test PII rules against reference regexes, and the BiLSTM-CRF against path enumeration and held-out spans.

All names, addresses and numbers in this module are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from dataclasses import astuple, replace
from itertools import pairwise, product

import numpy as np
import pytest

from stallwise.llm.bilstm_crf import BiLstmCrf, viterbi
from stallwise.llm.pii import (
    CORE,
    MARGIN,
    _encode_texts,
    find_pii,
    redact_pii,
    rule_spans,
    train_tagger,
)
from stallwise.llm.pii_rules import PII_KINDS, match_rules
from stallwise.llm.queries import scan_personal_data
from stallwise.llm.spans import SPANS_TYPE
from tests.helpers import records, values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    WORDS,
    to_multiset,
    documents,
    generate_text,
)


def find_pii_spans_reference(text: str) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def luhn_checksum(candidate: str) -> int:
        return (
            sum(
                sum(map(int, str(digit * (1 + i % 2))))
                for i, digit in enumerate(reversed(extract_digits(candidate)))
            )
            % 10
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda candidate: 12 <= len(extract_digits(candidate)) <= 19
            and not luhn_checksum(candidate),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def marked_text(seed: int) -> tuple[str, list[tuple]]:
    """Generate a text and its labelled spans: an email, plus a local phone number and a name that no rule matches.

    The text also contains an unlabelled non-PII number.
    """
    rng = random.Random(seed)
    entities = {
        "email": f"{rng.choice(WORDS)}.{rng.randrange(99)}@{rng.choice(WORDS)}.test",
        "phone": f"({rng.randrange(200, 999)}) 555-01{rng.randrange(10, 99)}",
        "name": f"Dr. {rng.choice(WORDS).title()} {rng.choice(WORDS).title()}",
        None: rng.choice([str(rng.randrange(2030)), f"{rng.random():.1f}"]),
    }
    text, spans = "", []
    for kind, entity in rng.sample(list(entities.items()), len(entities)):
        text += (
            generate_text(rng.getrandbits(30), rng.randrange(3, 40)).rstrip(".") + " "
        )
        spans += [(kind, len(text), len(text) + len(entity))] if kind else []
        text += f"{entity} and "
    return text, spans


@pytest.fixture(scope="module")
def tagger(spark):
    malformed_rows = [(None, None), ("short", [None, (None, 0, 2), ("name", 9, 20)])]
    labelled_df = spark.createDataFrame(
        [*map(marked_text, range(300)), *malformed_rows],
        f"text string, spans {SPANS_TYPE}",
    )
    return train_tagger(labelled_df, hidden=16)


def build_tiny_network() -> BiLstmCrf:
    rng = np.random.default_rng(0)
    network = BiLstmCrf(
        *(
            param.astype(float)
            for param in astuple(BiLstmCrf.initial(np.eye(5), 3, 2, 3, rng))
        )
    )
    network.transitions[:] = rng.normal(size=(3, 3))
    return network


def score_all_paths(network: BiLstmCrf, window: np.ndarray) -> dict[tuple, float]:
    emissions = network.emissions(window[:, None])[:, :, 0]
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(network.transitions[tag_pair] for tag_pair in pairwise(path))
        for path in product(range(3), repeat=len(window))
    }


def test_rules_match_reference_regexes_on_fuzzed_texts():
    fragments = "a|b.c|@|@d.e|_|.|.|-| |+1|(|0|25|256|1.2.3|4111 1111|é|٣".split("|")
    rng, seen_kinds = random.Random(7), set()
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=40))
        assert match_rules(text) == find_pii_spans_reference(text)
        seen_kinds |= {kind for kind, _, _ in match_rules(text)}
    assert seen_kinds == set(PII_KINDS)
    assert match_rules("7" * 300_000 + "a" * 300_000 + " @x.y") == []


def test_gradients_match_finite_differences_of_brute_force_loss():
    network = build_tiny_network()
    rng = np.random.default_rng(1)
    symbols = rng.integers(5, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))

    def compute_loss() -> float:
        path_scores = [score_all_paths(network, window) for window in symbols.T]
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[tuple(path)]
            for scores, path in zip(path_scores, tags.T)
        )

    for weight, gradient in zip(network.weights, network.gradients(symbols, tags)):
        perturbation = 1e-7 * rng.normal(size=weight.shape)
        loss_before = compute_loss()
        weight += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_decode_finds_best_path_even_when_viterbi_is_skipped():
    network = build_tiny_network()
    symbols = np.random.default_rng(2).integers(5, size=(5, 60))
    network.output[:] *= 12
    for bias in (0, 2, 4, 8):
        network.tag_bias[0] = bias
        best_paths = [
            max(scores, key=scores.get)
            for scores in (score_all_paths(network, window) for window in symbols.T)
        ]
        assert list(map(tuple, network.decode(symbols).T)) == best_paths
        assert (
            list(map(tuple, viterbi(network.emissions(symbols), network.transitions).T))
            == best_paths
        )


def test_detects_held_out_spans_with_exact_offsets(tagger):
    texts, labels = zip(*map(marked_text, range(1000, 1200)))
    predicted, expected = (
        {(n, *span) for n, spans in enumerate(span_lists) for span in spans}
        for span_lists in (tagger.tag(texts), labels)
    )
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_span_crossing_window_boundary_is_not_split(tagger):
    phone = "(415) 555-0142"
    starts = range(CORE - len(phone) - 1, CORE + 2)
    texts = [f"{('babe ' * 99)[: start - 1]} {phone} and more" for start in starts]
    assert tagger.tag(texts) == [
        [("phone", start, start + len(phone))] for start in starts
    ]
    assert tagger.tag(texts[3:4]) == tagger.tag(texts)[3:4]


def test_detects_span_much_longer_than_training_spans(tagger):
    max_span_length = max(
        end - start for seed in range(300) for _, start, end in marked_text(seed)[1]
    )
    email = f"hake.{'7' * 2 * max_span_length}@limo.test"
    assert tagger.tag([f"bace dino {email} and fogu"]) == [
        [("email", 10, 10 + len(email))]
    ]


def test_decoded_spans_are_filtered_only_by_confidence(tagger):
    tags = np.array([0, 1, 2, 2, 0])
    low_confidence = np.full(5, 0.6)
    assert (
        tagger._spans(tags, np.ones(5)) == [("email", 1, 4)]
        and tagger._spans(tags, low_confidence) == []
    )
    assert replace(tagger, min_confidence=0)._spans(tags, low_confidence) == [
        ("email", 1, 4)
    ]


def test_windowed_decoding_matches_full_text_decoding(tagger):
    text = " ".join(marked_text(seed)[0] for seed in range(2000, 2020))
    tags = tagger.network.decode(_encode_texts([text])[0][:, None])[
        MARGIN : MARGIN + len(text), 0
    ]
    assert len(text) > 20 * CORE
    assert replace(tagger, min_confidence=0).tag([text]) == [
        tagger._spans(tags, np.ones(len(text)))
    ]


def test_tagger_trained_with_variants_detects_pii_missed_by_rules(spark, sample):
    labelled_df = spark.read.parquet(f"{sample}/documents.parquet").withColumn(
        "spans", rule_spans()
    )
    variants = [
        ("email", "hake.limo [at] example [dot] org"),
        ("phone", "(415) 555-0142"),
        ("ip", "10[.]20[.]30[.]40"),
    ]
    # The last value looks like a card number but fails the Luhn check.
    texts = [
        f"write to {entity} and more"
        for entity in (*(entity for _, entity in variants), "4111 1111 1111 1112")
    ]
    result_df = find_pii(
        documents(spark, enumerate(texts)),
        train_tagger(labelled_df, steps=800, with_variants=True),
    )
    expected = [
        (doc_id, (), ((kind, 9, 9 + len(entity)),))
        for doc_id, (kind, entity) in enumerate(variants)
    ]
    assert to_multiset(result_df, "doc_id", "rule_spans", "spans") == Counter(
        [*expected, (3, (), ())]
    )


def test_tagger_extends_rule_spans_and_leaves_rows_without_pii_unchanged(spark, tagger):
    text = "bace dino hake.7@limo.test and fogu (415) 555-0142 and nupa 10.0.0.1"
    clean_rows = [row for row in EDGE_CASE_ROWS if (row[1] or "").isascii()]
    docs_df = documents(spark, [(0, text), *clean_rows], ["found", "spans"])
    rule_matches = (("email", 10, 26), ("ip", 60, 68))
    tagger_match = ("phone", 36, 50)

    expected = [
        (0, rule_matches, (rule_matches[0], tagger_match, rule_matches[1]), "extra"),
        *((row[0], (), (), "extra") for row in clean_rows),
    ]
    assert to_multiset(
        find_pii(docs_df, tagger), "doc_id", "rule_spans", "spans", "found"
    ) == Counter(expected)
    redacted_row = (0, "bace dino _ and fogu _ and nupa _")
    assert to_multiset(redact_pii(docs_df, tagger, "_"), "doc_id", "text") == Counter(
        [redacted_row, *clean_rows]
    )
    assert find_pii(documents(spark, EDGE_CASE_ROWS), tagger).filter(
        "spans IS NOT NULL"
    ).count() == len(EDGE_CASE_ROWS)


def test_falls_back_to_rules_without_labelled_spans(spark):
    empty_df = documents(spark, [])
    untrained_tagger = train_tagger(empty_df.withColumn("spans", rule_spans()))
    assert values(find_pii(empty_df, untrained_tagger)) == []
    assert to_multiset(
        find_pii(documents(spark, [(1, "a@b.test")]), untrained_tagger), "spans"
    ) == Counter([(("email", 0, 8),)])


def test_report_includes_all_rule_spans_with_few_false_positives(
    spark, sample, sample_rows
):
    report = {row["doc_id"]: row for row in records(scan_personal_data(spark, sample))}
    false_positives = 0
    assert len(report) == len(sample_rows)
    for doc_id, text in sample_rows:
        row, spans = report[doc_id], find_pii_spans_reference(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        false_positives += bool(row["spans"]) and not re.search(
            r"@|[0-9.]{7}|\+[0-9]", text
        )
    assert false_positives <= 0.002 * len(sample_rows)
