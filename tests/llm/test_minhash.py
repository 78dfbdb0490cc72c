"""Test MinHash clustering against a brute-force pairwise comparison of shingle sets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from stallwise.llm import minhash
from stallwise.llm.minhash import (
    BandingConfig,
    drop_near_duplicates,
    group_near_duplicates,
    shingle_set,
)
from stallwise.llm.queries import group_by_minhash
from tests.helpers import get_query_plan, values
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def build_shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return set(zip(*(words[offset:] for offset in range(min(size, len(words))))))


def cluster_brute_force(rows, shingle_size: int) -> Counter:
    shingle_sets = [build_shingles(text, shingle_size) for _, text in rows]
    labels = list(range(len(rows)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if left and 5 * min(len(left), len(right)) >= 4 * max(
                len(left), len(right)
            ):
                if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                    old_label, new_label = labels[i], labels[j]
                    labels = [
                        new_label if label == old_label else label for label in labels
                    ]
    ids_by_label = defaultdict(list)
    for label, (doc_id, _) in zip(labels, rows):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    min_ids = [min(ids_by_label[label], default=None) for label in labels]
    return Counter(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"typo{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [1, 2, 5])
def test_hashed_shingle_count_matches_reference(size):
    for text in [
        *(text for _, text in EDGE_CASE_ROWS),
        "a b a b a b",
        "a a a",
        "A b\tB a",
    ]:
        assert len(shingle_set((text or "").encode(), size)) == len(
            build_shingles(text, size)
        )


def test_half_key_collision_rate_matches_formula():
    banding = BandingConfig(half_keys=6, half_key_hashes=3)
    rng = np.random.default_rng(0)
    trials = [rng.integers(2**64, size=100, dtype=np.uint64) for _ in range(4000)]
    missed = [
        np.count_nonzero(banding.keys_of(hashes[:85]) == banding.keys_of(hashes[15:]))
        < 2
        for hashes in trials
    ]
    assert np.mean(missed) == pytest.approx(banding.miss_chance(0.7), abs=0.025)
    assert BandingConfig().tables == 496 and BandingConfig().miss_chance(0.8) < 2e-6


def test_banding_config_is_derived_from_threshold():
    assert (
        BandingConfig.for_threshold(0.8)
        == BandingConfig.for_threshold(1)
        == BandingConfig()
    )
    assert all(
        BandingConfig.for_threshold(tenths / 10).miss_chance(tenths / 10) <= 2e-6
        for tenths in range(1, 11)
    )
    with pytest.raises(ValueError, match="banding of your own"):
        BandingConfig.for_threshold(0.01)


def test_low_threshold_finds_all_pairs(spark):
    def make_text(pair_id: int, start: int) -> str:
        return " ".join(f"w{pair_id}_{i}" for i in range(start, start + 30))

    rows = [
        (2 * pair_id + side, make_text(pair_id, 10 * side))
        for pair_id in range(60)
        for side in (0, 1)
    ]
    clusters_df = group_near_duplicates(
        documents(spark, rows), shingle_words=1, threshold=0.5
    )
    assert dict(values(clusters_df, "doc_id", "component_id")) == {
        doc_id: doc_id - doc_id % 2 for doc_id, _ in rows
    }


def test_dedup_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    text_a = generate_text(1, 300)
    text_b = generate_text(2, 300)
    text_c = generate_text(3, 300)
    long_text = generate_text(4, 50_000)
    expected_rows = [
        (1, text_a),
        (1, text_b),
        (None, text_c),
        (4, long_text),
        (7, None),
        (8, ""),
        (9, " \n"),
        (9, " \n"),
    ]
    duplicate_rows = [
        (1, text_a),
        (None, text_a),
        (2, mutate_text(text_a, 0, 1)),
        (3, text_b.upper()),
        (None, text_c),
        (5, long_text),
    ]
    docs_df = documents(
        spark, duplicate_rows + expected_rows, ["digest", "first", "root"]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == Counter(expected_rows)
    assert values(drop_near_duplicates(documents(spark, []))) == []


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    def make_text(start: int, end: int) -> str:
        return " ".join(f"w{i}" for i in range(start, end))

    rows = [
        (5, make_text(0, 80)),
        (4, make_text(0, 100)),
        (3, make_text(0, 125)),
        (2, make_text(1000, 1079)),
        (1, make_text(1000, 1100)),
    ]
    clusters_df = group_near_duplicates(documents(spark, rows), shingle_words=1)
    assert dict(values(clusters_df, "doc_id", "component_id")) == {
        5: 3,
        4: 3,
        3: 3,
        2: 2,
        1: 1,
    }


@pytest.mark.parametrize("block_shingles", [2_000, 1 << 19])
def test_clusters_match_brute_force_with_skew_chain_and_edge_cases(
    spark, block_shingles
):
    original = generate_text(1, 150)
    chain = [generate_text(2, 150)]
    for step in range(30):
        chain.append(mutate_text(chain[-1], step, 6))
    texts = [
        *(mutate_text(original, seed, seed % 16) for seed in range(120)),
        *[original] * 60,
        original.upper(),
        *chain,
    ]
    rows = [
        *enumerate(texts, 100),
        *((n, generate_text(n)) for n in range(500, 540)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows, ["digest", "node", "kept", "component_id"])
    assert to_multiset(
        group_near_duplicates(docs_df, 2, block_shingles=block_shingles)
    ) == cluster_brute_force(rows, 2)


def test_large_near_duplicate_cluster_needs_no_block_comparisons(spark, monkeypatch):
    block_pair_counts = []
    original_blocks_to_meet = minhash._blocks_to_meet

    def spy_blocks_to_meet(members_df):
        block_pair_counts.append(original_blocks_to_meet(members_df).count())
        return original_blocks_to_meet(members_df)

    monkeypatch.setattr(minhash, "_blocks_to_meet", spy_blocks_to_meet)
    docs_df = documents(
        spark,
        [(seed, mutate_text(generate_text(1, 300), seed, 1)) for seed in range(400)],
    )
    assert set(
        values(group_near_duplicates(docs_df, block_shingles=10_000), "component_id")
    ) == {0}
    assert block_pair_counts == [0]


def test_empty_input_and_blank_texts_produce_no_matches(spark):
    assert values(group_near_duplicates(documents(spark, []))) == []
    clusters_df = group_near_duplicates(documents(spark, [(1, ""), (2, ""), (3, None)]))
    assert sorted(values(clusters_df)) == [
        (doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)
    ]


def test_report_matches_brute_force_on_sample(spark, sample, sample_rows):
    assert to_multiset(group_by_minhash(spark, sample)) == cluster_brute_force(
        sample_rows, 2
    )


def test_keys_and_shingle_sets_are_never_broadcast(spark, monkeypatch):
    plans = []
    original_materialize = minhash.materialize

    def spy_materialize(df):
        plans.append(get_query_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(minhash, "materialize", spy_materialize)
    clusters_df = group_near_duplicates(
        documents(
            spark,
            [(seed, mutate_text(generate_text(1, 300), seed, 1)) for seed in range(40)],
        )
    )
    assert set(values(clusters_df, "component_id")) == {0}
    assert any("Join" in plan for plan in plans)
    assert not [
        plan for plan in (*plans, get_query_plan(clusters_df)) if "Broadcast" in plan
    ]
