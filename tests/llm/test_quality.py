"""Test quality rules against Python and SQL references, and the likelihood ratio against its formula and held-out labels."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from stallwise.llm.plain_sql import TEXT_METRICS_SQL
from stallwise.llm.quality import _tokenize, fit_log_ratios, evaluate_quality
from stallwise.llm.queries import read_table, screen_quality
from tests.helpers import assert_same_rows, get_query_plan, records, values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    split_words,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measure(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def ngrams(text: str) -> list[tuple]:
    tokens = re.findall(r"[a-z]+|[!-/]+", text)
    return [*zip(tokens), *zip(tokens, [*tokens[1:], None])]


def test_metrics_match_reference_on_repetitive_and_edge_case_texts(spark):
    rng = random.Random(2)
    fragments = ["a", "b", "#", "🙂", " ", " ", " ", " ", "\n", "\r\n", "\t"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(400)))) for n in range(300)
    ] + EDGE_CASE_ROWS
    docs_df = documents(spark, rows, ["n_words", "kept", "tokens", "bucket"])
    assert to_multiset(
        evaluate_quality(docs_df, fit_log_ratios(docs_df, docs_df)), *METRIC_COLUMNS
    ) == Counter(measure(*row) for row in rows)


def test_rule_thresholds_are_inclusive(spark):
    def make_text(n_unique: int, n_repeated: int) -> str:
        return " ".join([f"w{n}" for n in range(n_unique)] + ["again"] * n_repeated)

    docs_df = documents(
        spark,
        enumerate(
            [make_text(49, 0), make_text(50, 0), make_text(25, 25), make_text(25, 26)]
        ),
    )
    assert sorted(
        values(evaluate_quality(docs_df, [0], threshold=0), "doc_id", "kept")
    ) == list(enumerate([0, 1, 1, 0]))


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    target_texts = ["a b c", "a b, b"]
    other_texts = ["a!! b!! d", "c c"]
    num_buckets = 1 << 12
    target_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in ngrams(text))
        for texts in (target_texts, target_texts + other_texts)
    )

    def log_ratio(ngram: tuple) -> float:
        raw_frequency = raw_counts[ngram] / raw_counts.total()
        return math.log(
            0.02
            + 0.98
            * (1000 * target_counts[ngram] / raw_frequency + num_buckets)
            / (1000 * target_counts.total() + num_buckets)
        )

    docs_df = documents(spark, enumerate(target_texts + other_texts))
    model = fit_log_ratios(
        documents(spark, enumerate(target_texts * 1000)), docs_df, num_buckets
    )
    expected = [
        sum(map(log_ratio, ngrams(text))) / len(ngrams(text))
        for text in target_texts + other_texts
    ]
    assert values(
        evaluate_quality(docs_df, model).orderBy("doc_id"), "log_ratio"
    ) == pytest.approx(expected, abs=1e-5)


def test_falls_back_to_rules_with_empty_target_corpus(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, generate_text(1)), (2, None)])
    assert sorted(
        values(
            evaluate_quality(docs_df, fit_log_ratios(empty_df, docs_df)),
            "doc_id",
            "log_ratio",
            "kept",
        )
    ) == [
        (1, 0, True),
        (2, 0, False),
    ]
    assert values(evaluate_quality(empty_df, fit_log_ratios(docs_df, empty_df))) == []


def test_predictions_match_held_out_labels(spark, sample, sample_labels):
    docs_df = read_table(spark, sample, "documents")
    target_df = docs_df.where(
        col("doc_id").isin(
            [n for n, label in sample_labels.items() if label["quality"] and n % 2]
        )
    )
    # The labels ignore length, so exclude texts that fail the minimum word count.
    held_out_df = evaluate_quality(docs_df, fit_log_ratios(target_df, docs_df)).where(
        "doc_id % 2 = 0 AND n_words >= 50"
    )
    kept_by_doc_id = dict(values(held_out_df, "doc_id", "kept"))
    for quality in (0, 1):
        predictions = [
            kept_by_doc_id[n]
            for n, label in sample_labels.items()
            if label["quality"] == quality and n in kept_by_doc_id
        ]
        assert predictions.count(quality) >= 0.98 * len(predictions) > 0


def test_report_matches_reference_sql_without_python_udfs_or_shuffles(
    spark, sample, sample_sql, capsys
):
    report_df = screen_quality(spark, sample)
    assert_same_rows(records(report_df), sample_sql(TEXT_METRICS_SQL), METRIC_COLUMNS)
    report_df.where("kept").explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", plan)
        and plan.count("flatten(") == 1
    )


def test_utf8_is_validated_once_and_tokenization_matches_reference_regex(spark):
    # Synthetic texts: each control, punctuation and Latin character, plus some Unicode spaces, placed between letters.
    rows = [
        (code_point, f"a{chr(code_point)}b{chr(code_point) * 2}!")
        for code_point in (*range(0x180), 0x2003, 0x2028, 0x3000, 0x1F642)
    ]
    docs_df = documents(spark, rows)
    token_pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|[!-/:-@\[-`{-~]+"
    tokens_df = docs_df.select("doc_id", _tokenize(col("text")).alias("tokens"))
    assert dict(values(tokens_df)) == {
        code_point: re.findall(token_pattern, text) for code_point, text in rows
    }
    scored_df = evaluate_quality(docs_df, [0])
    assert get_query_plan(scored_df).lower().replace("_", "").count("makevalid") == 1
    assert to_multiset(scored_df, *METRIC_COLUMNS) == Counter(
        measure(*row) for row in rows
    )
