"""Test cross-entropy difference scoring against in-memory Kneser-Ney reference models."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from stallwise.llm import bundles
from stallwise.llm.lm_scoring import cross_entropy_difference
from stallwise.llm.queries import score_cross_entropy
from tests.helpers import values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

BOUNDARY, UNKNOWN = object(), object()


def tokenize(text: str | None) -> list[str]:
    return "".join(character.lower()[0] for character in text or "").split()


class KneserNey:
    def __init__(
        self, texts: list[str | None], vocabulary: set[str], discount: float
    ) -> None:
        self.vocabulary = vocabulary
        self.discount = discount
        self.counts = Counter(bigram for text in texts for bigram in self.bigrams(text))
        self.uses = Counter(context for context, _ in self.counts.elements())
        self.followers = Counter(context for context, _ in self.counts)
        self.predecessors = Counter(word for _, word in self.counts)

    def bigrams(self, text: str | None) -> list[tuple]:
        return list(
            pairwise(
                [
                    BOUNDARY,
                    *(w if w in self.vocabulary else UNKNOWN for w in tokenize(text)),
                    BOUNDARY,
                ]
            )
        )

    def probability(self, context: object, word: object) -> float:
        continuation_prob = (self.predecessors[word] + 1) / (
            len(self.counts) + len(self.vocabulary) + 2
        )
        if not self.uses[context]:
            return continuation_prob
        discounted_count = max(self.counts[context, word] - self.discount, 0)
        return (
            discounted_count
            + self.discount * self.followers[context] * continuation_prob
        ) / self.uses[context]


def assert_scores_match_reference(
    scored_df, rows, target_texts, size=None, discount=1.0
):
    word_counts = Counter(word for text in target_texts for word in tokenize(text))
    vocabulary = set(
        sorted(
            (w for w in word_counts if word_counts[w] > 1),
            key=lambda w: (-word_counts[w], w.encode()),
        )[:size]
    )
    models = [
        KneserNey(texts, vocabulary, discount)
        for texts in (target_texts, [text for _, text in rows])
    ]
    bigrams = defaultdict(list)
    for doc_id, text in rows:
        bigrams[doc_id] += models[0].bigrams(text)

    actual = values(scored_df)
    assert Counter(row[0] for row in actual) == Counter(list(bigrams))
    for doc_id, *metrics in actual:
        doc_bigrams = bigrams[doc_id]
        losses = [
            -sum(math.log(model.probability(*bigram)) for bigram in doc_bigrams)
            / len(doc_bigrams)
            for model in models
        ]
        assert metrics == pytest.approx(
            [len(doc_bigrams), *losses, losses[0] - losses[1]], abs=1e-5
        )


def test_reference_model_probabilities_sum_to_one():
    model = KneserNey(
        [generate_text(1), generate_text(2)], set(tokenize(generate_text(1))), 0.75
    )
    for context in (BOUNDARY, UNKNOWN, "never seen"):
        probabilities = [
            model.probability(context, word)
            for word in (*model.vocabulary, BOUNDARY, UNKNOWN)
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_scores_match_reference_with_many_shards_skew_and_edge_cases(spark):
    rows = [
        (n, f"{generate_text(n)} {'la la ' * 300}") for n in range(100, 130)
    ] + EDGE_CASE_ROWS
    target_texts = [generate_text(n, 300) for n in range(125, 135)] + [None]
    docs_df = documents(spark, rows, ["key", "score", "payload"])
    scored_df = cross_entropy_difference(
        docs_df,
        documents(spark, enumerate(target_texts)),
        100,
        discount=0.75,
        shard_tokens=4_000,
    )
    assert_scores_match_reference(
        scored_df, rows, target_texts, size=100, discount=0.75
    )


def test_default_vocabulary_includes_all_words_seen_twice(spark):
    target_texts = [
        " ".join(f"w{n:06d}" for n in range(start, start + 1000))
        for start in range(0, 251_000, 1000)
    ] * 2
    rows = [
        (1, "w250500 w250501 w250502"),
        (2, "w250502 w250501 w250500"),
        (3, "w249999 w250000 unseen"),
    ]
    assert_scores_match_reference(
        cross_entropy_difference(
            documents(spark, rows), documents(spark, enumerate(target_texts))
        ),
        rows,
        target_texts,
    )


def test_shuffle_router_delivers_all_records_with_bounded_row_count(spark):
    keys = np.arange(1600)
    num_blocks = 200
    router = bundles.ShuffleRouter(1600)
    scattered = pa.Table.from_batches(
        router.scatter(keys, keys * num_blocks + block) for block in range(num_blocks)
    )
    relayed = router.relay(spark.createDataFrame(scattered)).toArrow()
    assert len(scattered) == 40 * num_blocks and len(relayed) <= 40 * len(keys)
    records = [
        bundles.unpack_columns(payload)[0] for payload in relayed["payload"].to_pylist()
    ]
    assert sorted(np.concatenate(records)) == list(range(len(keys) * num_blocks))
    assert all(
        set(bundle // num_blocks) == {key}
        for key, bundle in zip(relayed["key"].to_pylist(), records)
    )


@pytest.mark.parametrize(("common_words", "fan_out"), [(0, 1024), (30, 4)])
def test_scores_are_independent_of_common_words_and_fan_out(
    spark, monkeypatch, common_words, fan_out
):
    monkeypatch.setattr(bundles, "MAX_FAN_OUT", fan_out)
    rows = [
        (n, f"{generate_text(n)} {'la la ' * 300}") for n in range(100, 130)
    ] + EDGE_CASE_ROWS
    target_texts = [generate_text(n, 300) for n in range(125, 135)] + [None, "la la"]
    input_dfs = documents(spark, rows), documents(spark, enumerate(target_texts))
    scored_df = cross_entropy_difference(
        *input_dfs, discount=0.75, shard_tokens=4_000, common_words=common_words
    )
    assert_scores_match_reference(scored_df, rows, target_texts, discount=0.75)


def test_empty_inputs_produce_uniform_model_or_no_rows(spark):
    rows = [(1, "a b"), (2, None)]
    empty_df = documents(spark, [])
    assert_scores_match_reference(
        cross_entropy_difference(documents(spark, rows), empty_df), rows, []
    )
    assert values(cross_entropy_difference(empty_df, documents(spark, rows))) == []
    assert values(cross_entropy_difference(empty_df, empty_df)) == []


def test_unseen_in_domain_texts_score_lower_than_out_of_domain_texts(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 200)
                if n < 20
                else " ".join(sorted(generate_text(n, 200).split()))
            ),
        )
        for n in range(40)
    ]
    target_df = documents(spark, [(n, generate_text(n, 200)) for n in range(100, 160)])
    ranked_ids = values(
        cross_entropy_difference(documents(spark, rows), target_df).orderBy("score"),
        "doc_id",
    )
    assert set(ranked_ids[:20]) == set(range(20))


def test_score_cross_entropy_uses_high_quality_documents_as_target(
    spark, sample, sample_rows, sample_labels
):
    target_texts = [
        text
        for doc_id, text in sample_rows
        if sample_labels.get(doc_id, {}).get("quality")
    ]
    assert_scores_match_reference(
        score_cross_entropy(spark, sample), sample_rows, target_texts
    )
