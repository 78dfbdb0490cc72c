"""Test the bitmap trie against a reference that enumerates every prefix. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from stallwise.llm import prefix_trie
from stallwise.llm.prefix_trie import build_trie, with_texts
from stallwise.llm.queries import share_prefixes, build_trie_report
from tests.helpers import values
from tests.llm.corpora import to_multiset

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def enumerate_prefixes(paths: dict[int, list[tuple[str, str]]]) -> Counter:
    conv_ids_by_node = defaultdict(list)
    children_by_node = defaultdict(set)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            conv_ids_by_node[tuple(path[:depth])].append(conv_id)
    for node in filter(None, conv_ids_by_node):
        children_by_node[node[:-1]].add(node)
    leaf_counts, saved_bytes, rows = {}, {}, Counter()
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        conv_ids, children = conv_ids_by_node[node], children_by_node[node]
        leaf_counts[node] = sum(map(leaf_counts.get, children)) or 1
        saved_bytes[node] = sum(map(saved_bytes.get, children)) + (
            (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if len(paths[conv_id]) == len(node)
        )
        parent_conv_id = conv_ids_by_node[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows[
            conv_ids[0],
            len(node),
            parent_conv_id,
            len(conv_ids),
            len(children),
            leaf_counts[node],
            saved_bytes[node],
            digest,
        ] += 1
    return rows


def create_turns_df(spark, paths):
    rows = [
        (conv_id, 3 * position, *turn)
        for conv_id, path in paths.items()
        for position, turn in enumerate(path)
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, TURNS_SCHEMA)


@pytest.mark.parametrize("shard_size", [1, 7, 1024])
def test_nodes_match_reference_with_hot_prefix_and_duplicate_and_long_conversations(
    spark, shard_size
):
    rng = random.Random(1)
    messages = [
        (role, text) for role in ("user", "bot") for text in ("hi", "grüß 🙂", "")
    ]
    paths = {
        conv_id: rng.choices(messages, k=rng.randrange(6))
        for conv_id in range(-40, 120)
    }
    paths |= {
        conv_id: [("system", "be brief"), *rng.choices(messages, k=rng.randrange(3))]
        for conv_id in range(200, 290)
    }
    paths |= {
        conv_id: [("system", "be brief"), ("user", "thanks")]
        for conv_id in range(990, 1070)
    }
    paths |= {
        2**63 - 1: [("user", "x" * 200_000)] * 3,
        -(2**63): messages * 200,
        5000: messages * 150,
    }
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in paths], "conv_id long"
    )
    turns_df = create_turns_df(spark, paths).selectExpr(
        "*", "'extra' AS digest", "'extra' AS node"
    )

    trie = build_trie(turns_df, conv_ids_df, shard_size)
    assert to_multiset(build_trie_report(trie)) == enumerate_prefixes(paths)
    conv_id_chunks = values(trie.ends, "conv_ids")
    assert (
        sorted(sum(conv_id_chunks, [])) == sorted(paths)
        and max(map(len, conv_id_chunks)) <= shard_size
    )


@pytest.mark.parametrize("tier_turns, shard_size", [(1, 1024), (5, 2)])
def test_nodes_match_reference_when_conversations_branch_or_end_near_tier_boundaries(
    spark, tier_turns, shard_size
):
    rng = random.Random(3)
    messages = [
        (role, text) for role in ("user", "bot") for text in ("hi", "grüß 🙂", "")
    ]
    base_path = rng.choices(messages, k=200)
    paths = {
        n: base_path[: rng.randrange(17)]
        + rng.choices(messages[:2], k=rng.randrange(8))
        for n in range(-20, 40)
    }
    paths |= {
        7: base_path,
        2**63 - 1: base_path,
        -(2**63): base_path[:10],
        50: base_path[:10],
        51: [messages[0]] + base_path[:60],
        52: [],
    }
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in paths], "conv_id long"
    )
    assert to_multiset(
        build_trie_report(
            build_trie(
                create_turns_df(spark, paths), conv_ids_df, shard_size, tier_turns
            )
        )
    ) == enumerate_prefixes(paths)


def test_conversation_with_many_duplicate_rows_is_split_across_shards(
    slicing_spark, monkeypatch
):
    rows = (
        [(1, None, "user", "ping")] * 70
        + [(1, 0, "bot", "pong")] * 30
        + [(2, None, "user", "ping")] * 25
    )
    paths = {1: [row[2:] for row in rows[:100]], 2: [row[2:] for row in rows[100:]]}
    shard_sizes = []
    original_merged = prefix_trie._merged

    def spy_merged(parts_df, segments):
        shard_sizes.extend(values(parts_df.groupBy("tier", "shard").count(), "count"))
        return original_merged(parts_df, segments)

    monkeypatch.setattr(prefix_trie, "_merged", spy_merged)
    trie = build_trie(slicing_spark.createDataFrame(rows, TURNS_SCHEMA), tier_turns=10)
    assert to_multiset(build_trie_report(trie)) == enumerate_prefixes(paths)
    assert max(shard_sizes) == 11


def test_handles_nulls_ties_and_duplicate_rows_as_documented(spark):
    rows = [
        (1, 0, "a", "b"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "a", "b"),
        (None, 0, "lost", "lost"),
    ]
    rows += [
        (3, 0, "a", "bc"),
        (4, 0, "ab", "c"),
        (5, 0, "x", "y"),
        (5, 0, "x", "y"),
        (6, 0, "x", "y"),
    ]
    rows += [(7, 0, "p", "q"), (7, 0, "r", "s"), (8, 0, "r", "s"), (8, 0, "p", "q")]
    paths = dict.fromkeys((1, 2), [("", ""), ("a", "b")]) | dict.fromkeys(
        (7, 8), [("p", "q"), ("r", "s")]
    )
    paths |= {3: [("a", "bc")], 4: [("ab", "c")], 5: [("x", "y")] * 2, 6: [("x", "y")]}
    assert to_multiset(
        build_trie_report(build_trie(spark.createDataFrame(rows, TURNS_SCHEMA)))
    ) == enumerate_prefixes(paths)


def test_conversations_can_be_reconstructed_from_nodes_with_texts(spark):
    rng = random.Random(2)
    messages = [("user", "hi"), ("bot", "hi"), ("bot", None), (None, "grüß 🙂" * 5_000)]
    paths = {
        conv_id: rng.choices(messages, k=rng.randrange(1, 6)) for conv_id in range(60)
    }
    edge_cases_df = spark.createDataFrame(
        [(None, 0, "lost", "lost"), (99, None, "x", "y"), (99, None, "x", "y")],
        TURNS_SCHEMA,
    )
    turns_df = (
        create_turns_df(spark, paths)
        .union(edge_cases_df)
        .selectExpr("*", "'extra' AS digest", "'extra' AS position")
    )
    trie = build_trie(turns_df, shard_size=7)
    nodes = with_texts(trie.nodes, turns_df).collect()
    nodes_by_id = {bytes(n.node): n for n in nodes}
    nodes_by_position = {(n.conv_id, n.depth): n for n in nodes}

    def reconstruct_path(node):
        return (
            [
                *reconstruct_path(
                    nodes_by_position[node.parent_conv_id, node.depth - 1]
                ),
                (node.role, node.text),
            ]
            if node.depth
            else []
        )

    reconstructed = {
        conv_id: reconstruct_path(nodes_by_id[bytes(node_id)])
        for node_id, conv_ids in trie.ends.collect()
        for conv_id in conv_ids
    }
    expected = {
        conv_id: [(role or "", text or "") for role, text in path]
        for conv_id, path in paths.items()
    }
    assert reconstructed == expected | {99: [("x", "y")] * 2}
    total_bytes = sum(
        len(text.encode()) for path in reconstructed.values() for _, text in path
    )
    assert (
        total_bytes - sum(len(node.text.encode()) for node in nodes if node.depth)
        == nodes_by_position[0, 0].saved_bytes
    )


def test_empty_input_produces_no_nodes(spark):
    turns_df = spark.createDataFrame([], TURNS_SCHEMA)
    trie = build_trie(turns_df)
    assert (
        values(build_trie_report(trie))
        == values(with_texts(trie.nodes, turns_df))
        == []
    )


def test_report_matches_reference_on_sample(spark, sample):
    paths = defaultdict(list)
    for row in (
        pq.read_table(f"{sample}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        paths[row["conv_id"]].append((row["role"], row["text"]))
    assert to_multiset(share_prefixes(spark, sample)) == enumerate_prefixes(paths)
