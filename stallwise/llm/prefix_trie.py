"""Build a prefix trie of conversations from vertical bitmaps (as in Ayres et al., "Sequential Pattern Mining using a
Bitmap Representation", 2002).

Conversations with a common prefix of turns can share the computation for that prefix in training or serving. The trie
has a node for every distinct prefix, recording how many conversations share it and how many bytes that saves.

Conversations are sharded by id, never by content, so a very frequent first turn or conversation is spread over all
shards and causes no skew. Each shard builds an inverted index from (position, turn) to a bitset of its conversations.
A depth-first traversal intersects a node's bitset with those postings: each result is a child, its popcount is the
member count, and its intersection with the conversations of that length is the end list. Node ids are digests of the
path, so the per-shard partial nodes are merged by an ordinary aggregation. No text is shuffled.

A single conversation may contain a large share of all turns, so the trie is also split by depth into *tiers* with a
fixed number of levels, and a longer conversation into one *segment* per tier. Segments are sharded and traversed like
conversations, starting from the root (``top``) that the earlier segments lead to. Their contributions to ancestor
subtrees are propagated upwards afterwards.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    substring,
    unhex,
)

from stallwise.llm.batches import lengths_to_offsets
from stallwise.operators.frames import derive, lookup_join, summarize, union_all
from stallwise.operators.ranking import add_row_number
from stallwise.operators.timeline import Timeline, last_non_null, total
from stallwise.session import materialize, enable_skew_join_optimization

_DIGEST_BYTES = 16
_ROOT_NODE = bytes(_DIGEST_BYTES)
_MAX_TURNS_PER_SHARD = 100_000
_ROWS_PER_BATCH = 10_000

# One row per node and shard. ``place`` is the preorder index, so a subtree is a contiguous range of indices.
# ``passing`` lists the members that continue from the node into the next tier.
_PARTIAL_NODES_SCHEMA = (
    "tier long, shard long, place long, subtree_end long, node binary, parent_place long, depth long, "
    "role string, text_bytes long, members long, first long, ends array<long>, passing array<long>"
)
_SUBTREE_COLUMNS = ("children_below", "leaves_below", "saved_below")


class PrefixTrie(NamedTuple):
    """The ``nodes`` of a trie and its chunked end lists.

    Each row of ``ends`` has a ``node`` and ``conv_ids``, a sorted chunk of the ids of conversations that end there. A
    node's chunks cover disjoint id ranges, and none is larger than a shard.
    """

    nodes: DataFrame
    ends: DataFrame


class _Turn(NamedTuple):
    digest: bytes
    role: str | None
    text_bytes: int


class _Segment(NamedTuple):
    """The part of a conversation within one tier, rooted at node ``top``. ``goes_on`` is true if more turns follow."""

    tier: int
    top: bytes
    conv_id: int
    goes_on: bool


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_size: int = 1024,
    tier_turns: int = 20_000,
) -> PrefixTrie:
    """Build the trie from the columns ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    ``conversations`` may list additional ``conv_id`` values; those without turns end at the root. Each node has:

    - ``node``, a digest of its path, its ``depth`` and the ``role`` of its last turn;
    - ``conv_id``, its smallest member, whose turn number ``depth`` is that last turn, and its ``parent_conv_id``;
    - ``n_convs`` (member count), ``n_children``, and ``n_leaves``, the leaf count of its subtree, itself included;
    - ``saved_bytes``: the sum over that subtree of the UTF-8 size of each node's last text times (``n_convs`` - 1).

    Turns are ordered by ``turn``, nulls first. Tied rows, including duplicates, are all kept and ordered by a digest of
    role and text. A null role or text is treated as empty. Rows with a null ``conv_id`` are dropped. With no
    conversations the trie is empty, without even a root. Texts and conversations may have any length.
    ``shard_size`` and ``tier_turns`` bound the memory per task. They do not affect any metric, but the digests of
    nodes at depth ``tier_turns`` or greater depend on ``tier_turns``.
    """
    if shard_size < 1 or tier_turns < 1:
        raise ValueError("a shard needs a conversation, and a tier a turn")
    enable_skew_join_optimization(turns.sparkSession)
    hashed_turns = _hash_turns(turns)
    if conversations is not None:
        hashed_turns = union_all(
            [hashed_turns, conversations.select(col("conv_id").cast("long")).distinct()]
        )
    hashed_turns = materialize(hashed_turns.filter("conv_id IS NOT NULL"))
    segmented_turns, segments = _split_into_segments(hashed_turns, tier_turns)
    sorted_turns = segmented_turns.repartitionByRange(
        "top", "conv_id"
    ).sortWithinPartitions("top", "conv_id", "turn", "digest")

    def traverse_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _traverse_shard(shard, tier_turns)
            for shard in _iter_shards(_iter_rows(batches), shard_size)
        )

    partial_nodes = materialize(
        sorted_turns.select(*_Segment._fields, *_Turn._fields).mapInArrow(
            traverse_shards, _PARTIAL_NODES_SCHEMA
        )
    )
    return PrefixTrie(
        _merged(partial_nodes, segments),
        partial_nodes.filter("size(ends) > 0").selectExpr("node", "ends AS conv_ids"),
    )


def with_texts(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``text`` of the last turn to any subset of ``nodes`` of the trie of ``turns``; null for the root.

    The full set of nodes with texts, plus the end lists, encodes every conversation and stores each shared prefix once:
    a node's parent is identified by ``parent_conv_id`` and ``depth`` - 1. Nulls, ties and duplicates are handled as in
    ``build_trie``.
    """
    hashed_turns = _hash_turns(
        turns, coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    numbered_turns = add_row_number(
        hashed_turns.select("conv_id", "turn", "digest"),
        ["turn", "digest"],
        ["conv_id"],
    )
    last_turns = numbered_turns.selectExpr("conv_id", "position AS depth", "digest")
    texts = hashed_turns.select("conv_id", "digest", "text").dropDuplicates(
        ["conv_id", "digest"]
    )
    nodes_with_digest = nodes.join(last_turns, ["conv_id", "depth"], "left")
    return lookup_join(nodes_with_digest, texts, ["conv_id", "digest"]).select(
        *nodes.columns, "text"
    )


def compute_end_digests(ends: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` per ``node`` with an end list: the SHA-256 of its sorted, comma-separated decimal ids.

    Chunks are hashed incrementally, so a full list is never held in memory.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hash_chunks(chunks: Iterable[tuple[bytes, str]]) -> str:
            hasher = hashlib.sha256()
            for index, (_, joined_ids) in enumerate(chunks):
                hasher.update(f"{',' if index else ''}{joined_ids}".encode())
            return hasher.hexdigest()

        digests = (
            (node, hash_chunks(chunks))
            for node, chunks in groupby(_iter_rows(batches), itemgetter(0))
        )
        return _to_record_batches(digests, "node", "ends_sha256")

    sorted_chunks = ends.repartition("node").sortWithinPartitions(
        "node", col("conv_ids")[0]
    )
    serialized_chunks = sorted_chunks.selectExpr(
        "node", "array_join(CAST(conv_ids AS array<string>), ',')"
    )
    return serialized_chunks.mapInArrow(hash_batches, "node binary, ends_sha256 string")


def _hash_turns(turns: DataFrame, *extra_cols: Column) -> DataFrame:
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    digest = unhex(sha2(concat_ws(":", octet_length(role), role, text), 256))
    return turns.select(
        col("conv_id").cast("long"),
        "turn",
        substring(digest, 1, _DIGEST_BYTES).alias("digest"),
        make_valid_utf8(role).alias("role"),
        octet_length(text).cast("long").alias("text_bytes"),
        *extra_cols,
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def _to_record_batches(rows: Iterable[tuple], *names: str) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(map(pa.array, zip(*chunk))), list(names))
        for chunk in batched(rows, _ROWS_PER_BATCH)
    )


def _child_node_id(node: bytes, digest: bytes) -> bytes:
    """Return the id of the node reached from ``node`` by the turn or whole segment with this digest."""
    return hashlib.blake2b(node + digest, digest_size=_DIGEST_BYTES).digest()


def _split_into_segments(
    hashed_turns: DataFrame, tier_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the turns with their segment columns, and the segments of long conversations (None if there are none)."""
    unsplit_turns = derive(
        hashed_turns, tier="0L", top=f"X'{_ROOT_NODE.hex()}'", goes_on="false"
    )
    long_convs = summarize(hashed_turns, "conv_id", length="count(digest)").filter(
        f"length > {tier_turns}"
    )
    if long_convs.isEmpty():
        return unsplit_turns, None
    long_convs = materialize(long_convs)
    # The last sort key is a tiebreaker that allows a long run of duplicate rows to be split too.
    turns = derive(
        hashed_turns.join(long_convs, "conv_id").filter("digest IS NOT NULL"),
        copy="monotonically_increasing_id()",
    )
    turns = add_row_number(turns, ["turn", "digest", "copy"], ["conv_id"])
    turns = materialize(derive(turns, tier=f"(position - 1) DIV {tier_turns}"))
    ordered_digests_expr = "transform(sort_array(collect_list(struct(position, digest))), one -> hex(one.digest))"
    digest_expr = f"unhex(sha2(unhex(array_join({ordered_digests_expr}, '')), 256))"
    segments = materialize(
        summarize(
            turns, "conv_id", "tier", digest=digest_expr, spoken="sum(text_bytes)"
        )
    )
    split_turns = derive(
        turns.join(_resolve_segment_roots(segments), ["conv_id", "tier"]),
        goes_on=f"length > (tier + 1) * {tier_turns}",
    )
    return (
        materialize(
            union_all(
                [
                    unsplit_turns.join(long_convs, "conv_id", "left_anti"),
                    split_turns.select(*unsplit_turns.columns),
                ]
            )
        ),
        segments,
    )


def _resolve_segment_roots(stretches: DataFrame) -> DataFrame:
    """Compute each segment's root (``top``). This is sequential per conversation but reads one digest per segment."""

    def chain_digests(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, conv_segments in groupby(rows, itemgetter(0)):
            root = _ROOT_NODE
            for _, tier, digest in conv_segments:
                yield conv_id, tier, root
                root = _child_node_id(root, digest)

    def resolve_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            chain_digests(_iter_rows(batches)), "conv_id", "tier", "top"
        )

    sorted_segments = stretches.repartition("conv_id").sortWithinPartitions(
        "conv_id", "tier"
    )
    return sorted_segments.select("conv_id", "tier", "digest").mapInArrow(
        resolve_roots, "conv_id long, tier long, top binary"
    )


def _iter_shards(
    rows: Iterable[tuple], shard_size: int
) -> Iterator[dict[_Segment, list[_Turn]]]:
    """Group consecutive segments with the same root into shards, bounded by segment count and turn count.

    A row with a null digest declares a segment without adding a turn.
    """
    for _, root_rows in groupby(rows, itemgetter(1)):
        shard, num_turns = {}, 0
        for segment_key, turns in groupby(root_rows, itemgetter(0, 1, 2, 3)):
            shard[_Segment(*segment_key)] = path = [
                _Turn(*row[4:]) for row in turns if row[4] is not None
            ]
            num_turns += len(path)
            if len(shard) >= shard_size or num_turns >= _MAX_TURNS_PER_SHARD:
                yield shard
                shard, num_turns = {}, 0
        if shard:
            yield shard


def _traverse_shard(
    shard: dict[_Segment, list[_Turn]], tier_turns: int
) -> pa.RecordBatch:
    """Return the shard's partial nodes in preorder. Bit n of a bitset represents its n-th smallest conversation id."""
    tier, root, *_ = next(iter(shard))
    conv_ids = [segment.conv_id for segment in shard]
    paths = list(shard.values())
    continues_mask = sum(
        segment.goes_on << index for index, segment in enumerate(shard)
    )
    postings = defaultdict(int)
    masks_by_length = defaultdict(int)
    for index, path in enumerate(paths):
        masks_by_length[len(path)] |= 1 << index
        for position, turn in enumerate(path):
            postings[position, turn.digest] |= 1 << index

    partial_nodes = []
    stack = [((1 << len(conv_ids)) - 1, root, 0, 0, _Turn(root, None, 0))]
    while stack:
        members, node, parent_index, depth, turn = stack.pop()
        ended = members & masks_by_length[depth]
        remaining = members ^ ended
        while remaining:
            path = paths[_lowest_bit(remaining)]
            child_members = remaining & postings[depth, path[depth].digest]
            if depth + 1 < tier_turns:
                child_id = _child_node_id(node, path[depth].digest)
            else:
                child_id = _child_node_id(
                    root,
                    hashlib.sha256(b"".join(step.digest for step in path)).digest(),
                )
            stack.append(
                (child_members, child_id, len(partial_nodes), depth + 1, path[depth])
            )
            remaining ^= child_members
        id_lists = (
            [conv_ids[index] for index in _iter_set_bits(ended & mask)]
            for mask in (~continues_mask, continues_mask)
        )
        member_fields = (members.bit_count(), conv_ids[_lowest_bit(members)], *id_lists)
        partial_nodes.append(
            (
                node,
                parent_index,
                tier * tier_turns + depth,
                turn.role,
                turn.text_bytes,
                *member_fields,
            )
        )

    node, parent_index, depth, role, text_bytes, members, min_conv_id, ends, passing = (
        zip(*partial_nodes)
    )
    subtree_end = list(range(1, len(partial_nodes) + 1))
    for node_index in reversed(range(len(partial_nodes))):
        subtree_end[parent_index[node_index]] = max(
            subtree_end[parent_index[node_index]], subtree_end[node_index]
        )
    return pa.record_batch(
        {
            "tier": np.full(len(partial_nodes), tier),
            "shard": np.full(len(partial_nodes), conv_ids[0]),
            "place": np.arange(len(partial_nodes)),
            "subtree_end": subtree_end,
            "node": node,
            "parent_place": parent_index,
            "depth": depth,
            "role": pa.array(role, pa.string()),
            "text_bytes": text_bytes,
            "members": members,
            "first": min_conv_id,
            "ends": pa.array(ends, pa.list_(pa.int64())),
            "passing": pa.array(passing, pa.list_(pa.int64())),
        }
    )


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest_bit(bits)
        bits &= bits - 1


def _merged(parts: DataFrame, stretches: DataFrame | None) -> DataFrame:
    """Merge the per-shard partial nodes into final nodes.

    Values that count once per node are counted by the shard holding its smallest member. That shard also has all the
    node's ancestors in its tier, so every shard sums its own subtrees and a single aggregation covers all depths.
    """
    node_stats = summarize(
        parts, "node", conv_id="min(first)", is_leaf="every(subtree_end = place + 1)"
    )
    enriched_parts = lookup_join(
        parts.drop("ends", "passing"), node_stats, "node", "inner"
    )
    if stretches is None:
        enriched_parts = derive(enriched_parts, **dict.fromkeys(_SUBTREE_COLUMNS, "0L"))
    else:
        enriched_parts = materialize(enriched_parts)
        enriched_parts = enriched_parts.join(
            _below(parts, enriched_parts, stretches), ["tier", "shard", "place"], "left"
        )
        enriched_parts = derive(
            enriched_parts,
            **{name: f"coalesce({name}, 0)" for name in _SUBTREE_COLUMNS},
        )
    sum_cols = ("n_convs", "n_children", "n_leaves", "saved_bytes")
    key_schema = (
        "node binary, conv_id long, depth long, parent_conv_id long, role string"
    )
    schema = ", ".join([key_schema, *(f"{name} long" for name in sum_cols)])
    partial_aggs = enriched_parts.groupBy("tier", "shard").applyInArrow(
        _aggregate_shard_nodes, schema
    )
    return summarize(
        partial_aggs,
        *partial_aggs.columns[: -len(sum_cols)],
        **{name: f"sum({name})" for name in sum_cols},
    )


def _below(
    parts: DataFrame, enriched_parts: DataFrame, stretches: DataFrame
) -> DataFrame:
    """Compute what deeper tiers contribute to each partial node from which conversations continue into the next tier.

    A conversation contributes the children and leaves of which it is the smallest member, and the bytes of its turns at
    all other nodes. These are cumulative sums within a single conversation, so tiers need not be processed in sequence.
    """
    owned_stats = summarize(
        enriched_parts.filter("tier > 0 AND place > 0 AND first = conv_id"),
        "conv_id",
        "tier",
        children="count_if(parent_place = 0)",
        leaves="count_if(is_leaf)",
        stored="sum(text_bytes)",
    )
    segment_stats = derive(
        stretches.drop("digest").join(owned_stats, ["conv_id", "tier"], "left"),
        upwards="-tier",
    )
    measures = (
        last_non_null("coalesce(children, 0)"),
        total("leaves"),
        total("spoken - coalesce(stored, 0)"),
    )
    deeper_totals = (
        Timeline.of(segment_stats, ["conv_id"], ["upwards"])
        .scan(**dict(zip(_SUBTREE_COLUMNS, measures)))
        .rows
    )
    continuing_convs = parts.selectExpr(
        "tier", "shard", "place", "explode(passing) AS conv_id"
    )
    agg_exprs = {name: f"sum({name})" for name in _SUBTREE_COLUMNS}
    return summarize(
        continuing_convs.join(deeper_totals, ["conv_id", "tier"]),
        "tier",
        "shard",
        "place",
        **agg_exprs,
    )


def _aggregate_shard_nodes(parts: pa.Table) -> pa.Table:
    """Compute one shard's partial aggregates per node. The root of a deeper tier is counted in the tier above."""
    parts = parts.sort_by("place")
    conv_id, parent_index, subtree_end, members, text_bytes, min_conv_id, is_leaf = (
        parts[name].to_numpy()
        for name in (
            "conv_id",
            "parent_place",
            "subtree_end",
            "members",
            "text_bytes",
            "first",
            "is_leaf",
        )
    )
    children_below, leaves_below, saved_below = (
        parts[name].to_numpy() for name in _SUBTREE_COLUMNS
    )
    is_owned = min_conv_id == conv_id

    def sum_subtrees(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[subtree_end] - prefix_sums[:-1]

    partial_aggs = pa.table(
        {
            "node": parts["node"],
            "conv_id": conv_id,
            "depth": parts["depth"],
            "parent_conv_id": pa.array(
                conv_id[parent_index], mask=np.arange(len(parts)) == 0
            ),
            "role": parts["role"],
            "n_convs": members,
            "n_children": np.bincount(
                parent_index[1:][is_owned[1:]], minlength=len(parts)
            )
            + children_below,
            "n_leaves": sum_subtrees((is_owned & is_leaf) + leaves_below),
            "saved_bytes": sum_subtrees(
                (members - is_owned) * text_bytes + saved_below
            ),
        }
    )
    return partial_aggs.slice(1) if parts["tier"][0].as_py() else partial_aggs
