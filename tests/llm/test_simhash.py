"""Test SimHash grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stallwise.llm.pigeonhole import (
    BitPartition,
    allocate_thresholds,
    link_fingerprints,
    plan_partitions,
)
from stallwise.llm.queries import group_by_simhash
from stallwise.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.helpers import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_reference_fingerprint(text: str | None) -> int:
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        words[start : start + 3] for start in range(max(1, len(words) - 2)) if words
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            smaller, larger = sorted(
                (component_by_node[left], component_by_node[right]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return set(
        map(
            frozenset,
            {
                id(component): component for component in component_by_node.values()
            }.values(),
        )
    )


def group_by_hamming_distance(fingerprints, distance=3) -> set[frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance),
    )


def group_documents_reference(rows) -> list[tuple]:
    doc_hashes = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    group_by_hash = {
        value: group
        for group in group_by_hamming_distance([value for _, value in doc_hashes])
        for value in group
    }
    ids_by_group = {
        group: [i for i, value in doc_hashes if value in group and i is not None]
        for group in group_by_hash.values()
    }
    return [
        (doc_id, value, min(ids_by_group[group_by_hash[value]], default=None))
        for doc_id, value in doc_hashes
    ]


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate random walks of up to four bit flips per step, plus a dense cluster varying only in the low 14 bits."""
    rng = random.Random(seed)
    fingerprints = {0, 1 << 63}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(value)
    return [
        to_signed_int64(value)
        for value in fingerprints
        | {0xABCD << 48 | rng.getrandbits(14) for _ in range(90)}
    ]


def create_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )


@pytest.mark.parametrize(
    "plan",
    [
        [(16, 0)] * 4,
        [(32, 1), (16, 0), (16, 0)],
        [(40, 0), (24, 2)],
        [(32, 1), (32, 1)],
    ],
    ids=lambda plan: "_".join(str(threshold) for _, threshold in plan),
)
def test_valid_thresholds_match_brute_force_when_skewed_buckets_are_tiled(spark, plan):
    bits = iter(range(64))
    fingerprints = generate_clustered_fingerprints(4)
    partitions = [
        BitPartition(tuple(next(bits) for _ in range(width)), threshold)
        for width, threshold in plan
    ]
    edges = values(
        link_fingerprints(
            create_fingerprints_df(spark, fingerprints), partitions, 3, tile_size=16
        )
    )
    assert find_connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints
    )


@pytest.mark.parametrize("distance", [0, 3, 9])
def test_planned_partitions_match_brute_force(spark, distance):
    fingerprints = generate_clustered_fingerprints(5)
    plan = plan_partitions(create_fingerprints_df(spark, fingerprints), distance)
    assert sum(partition.threshold + 1 for partition in plan) == distance + 1
    edges = values(
        link_fingerprints(create_fingerprints_df(spark, fingerprints), plan, distance)
    )
    assert find_connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_correlated_bits_are_assigned_to_same_partition(spark):
    rng = random.Random(6)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 9))
    fingerprints = [
        to_signed_int64(
            rng.getrandbits(64) & ~correlated_mask | rng.choice([0, correlated_mask])
        )
        for _ in range(2000)
    ]
    assert any(
        set(range(0, 64, 9)) <= set(partition.bits)
        for partition in plan_partitions(create_fingerprints_df(spark, fingerprints), 3)
    )


def test_larger_corpora_use_fewer_partitions_with_higher_thresholds():
    def get_thresholds(corpus_size: int) -> list[int]:
        plan = allocate_thresholds(
            np.arange(64).reshape(8, 8), np.full((8, 256), corpus_size // 256), 3
        )
        return sorted(partition.threshold for partition in plan)

    assert [get_thresholds(size) for size in (10**5, 10**8, 10**10)] == [
        [0, 0, 0, 0],
        [0, 0, 1],
        [1, 1],
    ]


def test_groups_and_deduplicates_near_duplicates_and_edge_cases(spark):
    original = generate_text(1, 1500)
    near_duplicates = [
        (n, f"{original} {generate_text(n % 20, 4)}") for n in range(100, 160)
    ]
    rows = [
        *near_duplicates,
        (99, original.upper()),
        (98, generate_text(8)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows, ["key", "fingerprint", "leader"])
    expected = group_documents_reference(rows)
    assert to_multiset(group_near_duplicates(docs_df)) == Counter(
        (i, to_signed_int64(value), group) for i, value, group in expected
    )
    assert len({value for _, value, group in expected if group == 99}) > 1

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(values(deduplicated_df, "doc_id")) == [
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        7,
        10,
        98,
        99,
        2**63 - 1,
    ]


def test_empty_input_has_no_groups_and_all_null_ids_give_null_group_id(spark):
    assert values(group_near_duplicates(documents(spark, []))) == []
    assert values(group_near_duplicates(documents(spark, [(None, None)]))) == [
        (None, 0, None)
    ]


def test_report_matches_reference_on_sample(spark, sample, sample_rows):
    expected = Counter(
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in group_documents_reference(sample_rows)
    )
    assert to_multiset(group_by_simhash(spark, sample)) == expected
