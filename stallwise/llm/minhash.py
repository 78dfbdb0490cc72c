"""Near-duplicate detection by MinHash with tensored banding (Broder, 1997; Andoni and Indyk, 2006).

Each text gets several *half keys*, each combining a few minhashes, and every pair of half keys is the key of one hash
table. So 32 half keys of 4 minhashes fill 496 tables with 128 minhashes, where plain bands would need 3,968. Texts that
share a table key are candidates, and a candidate pair becomes an edge only if its full shingle sets are similar enough.

Candidate pairs are never materialized. Exact duplicates are first collapsed into one node. Nodes with candidates are
partitioned into blocks of bounded size, co-locating likely matches, and each block verifies its own candidates,
skipping those already connected. Buckets that still span several blocks and components are then verified in tiles of
two blocks. The cost of a near-duplicate cluster is therefore linear in its size, whatever share of the corpus it holds;
only nodes that match no other member are compared with all their candidates.

All joins here deliberately avoid broadcasting. Spark estimates a DataFrame's size from its compressed files and assumes
one element per array, so it would collect to the driver table keys, half keys and shingle sets that are hundreds of
times larger than estimated.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, sha2, unhex

from stallwise.llm.batches import (
    decode_segments,
    select_id_and_text,
    map_texts,
    lengths_to_offsets,
    segment_positions,
    sanitize_text,
)
from stallwise.llm.documents import unique_column_name
from stallwise.operators.components import connected_components, splitmix64
from stallwise.operators.frames import (
    derive,
    shuffled_join,
    shuffled_lookup_join,
    summarize,
)
from stallwise.operators.timeline import Timeline, total
from stallwise.session import materialize, scratch_space, enable_skew_join_optimization

_SHINGLE_CHUNK_SIZE = 512
_MAX_HALF_KEYS = 256
# Fixed per-node overhead added to the shingle count, which caps the number of nodes in a block of short texts.
_NODE_WEIGHT = 256


@dataclass(frozen=True)
class BandingConfig:
    """LSH banding with ``half_keys`` keys of ``half_key_hashes`` minhashes each; every pair forms a table key."""

    half_keys: int = 32
    half_key_hashes: int = 4

    def __post_init__(self) -> None:
        if self.half_keys < 2 or self.half_key_hashes < 1:
            raise ValueError("a table needs two half keys of at least one minhash")

    @classmethod
    def for_threshold(cls, threshold: float, max_miss: float = 2e-6) -> BandingConfig:
        """Return the default banding, relaxed until its false negative rate at ``threshold`` is at most ``max_miss``.

        Half keys are shortened first, which adds candidates but no tables; then their number is increased.
        """
        shorter_key_configs = (
            cls(half_key_hashes=num_hashes)
            for num_hashes in range(cls.half_key_hashes, 0, -1)
        )
        extra_key_configs = (
            cls(num_keys, 1)
            for num_keys in range(cls.half_keys + 1, _MAX_HALF_KEYS + 1)
        )
        for banding in chain(shorter_key_configs, extra_key_configs):
            if banding.miss_chance(threshold) <= max_miss:
                return banding
        raise ValueError(
            f"{_MAX_HALF_KEYS} half keys would overlook pairs at {threshold}; pass a banding of your own"
        )

    @property
    def tables(self) -> int:
        return self.half_keys * (self.half_keys - 1) // 2

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share fewer than two half keys."""
        match_prob = similarity**self.half_key_hashes
        return (1 - match_prob) ** (self.half_keys - 1) * (
            1 + (self.half_keys - 1) * match_prob
        )

    def keys_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the half keys of a set of shingle hashes (none if empty). Keys at different positions differ."""
        if not len(shingles):
            return np.empty(0, np.int64)
        multipliers = splitmix64(
            np.arange(1, self.half_keys * self.half_key_hashes + 1)
        )[:, None] | np.uint64(1)
        starts = range(0, len(shingles), _SHINGLE_CHUNK_SIZE)
        minhashes = np.min(
            [
                (multipliers * shingles[start : start + _SHINGLE_CHUNK_SIZE]).min(
                    axis=1
                )
                for start in starts
            ],
            axis=0,
        )
        return (
            splitmix64(minhashes).reshape(self.half_keys, -1).sum(axis=1).view(np.int64)
        )


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of a text's shingles in ascending order.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is one shingle.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    hashes = word_hashes
    for offset in range(1, min(shingle_words, len(word_hashes))):
        hashes = splitmix64(hashes[:-1]) + word_hashes[offset:]
    hashes = np.sort(splitmix64(hashes))
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: BandingConfig | None = None,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row, including duplicates.

    Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``, compared using integer
    arithmetic. The default banding is derived from the threshold, and misses at most two in a million of the pairs
    right at it. ``component_id`` is the smallest id in the row's connected component, and is null only if all those
    ids are. ``kept`` is true if that is the row's own id. Null, empty and blank texts have no shingles and match
    nothing. ``block_shingles`` limits how much a task verifies at once and has no effect on the result.
    """
    members, clusters = _cluster_documents(
        docs, shingle_words, threshold, banding, block_shingles
    )
    canonical_ids = shuffled_lookup_join(
        clusters, summarize(clusters, "root", leader="min(first)"), "root"
    ).select("digest", "leader")
    grouped = derive(
        shuffled_lookup_join(members, canonical_ids, "digest"),
        component_id="coalesce(leader, doc_id)",
    )
    return grouped.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: BandingConfig | None = None,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by ``group_near_duplicates``.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text, and duplicate rows are
    reduced to one. Rows with null, empty or blank text belong to no cluster and are all kept.
    """
    _, clusters = _cluster_documents(
        docs, shingle_words, threshold, banding, block_shingles
    )
    min_id_col = unique_column_name(docs, "first")
    digest_col = unique_column_name(docs, "digest")
    canonical_keys = summarize(
        clusters, "root", leader="min(struct(first IS NULL, first, digest))"
    )
    canonical_keys = canonical_keys.selectExpr(
        f"leader.first AS {min_id_col}", f"leader.digest AS {digest_col}"
    )
    is_canonical = (_text_digest(sanitize_text()) == col(digest_col)) & col(
        "doc_id"
    ).cast("long").eqNullSafe(col(min_id_col))
    deduplicated = (
        shuffled_join(docs, canonical_keys, is_canonical)
        .dropDuplicates([digest_col])
        .drop(min_id_col, digest_col)
    )
    return deduplicated.union(docs.filter(~sanitize_text().rlike(r"[^\x20\x09-\x0D]")))


def _text_digest(text: Column | str) -> Column:
    return unhex(sha2(text, 256))


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    banding: BandingConfig | None,
    block_shingles: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's sketch, and the smallest id (``first``) and cluster ``root`` per non-blank text ``digest``."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    enable_skew_join_optimization(docs.sparkSession)
    texts = select_id_and_text(docs).withColumn("digest", _text_digest("text"))
    members = materialize(
        _compute_sketches(
            texts, shingle_words, banding or BandingConfig.for_threshold(threshold)
        )
    )
    distinct_texts = summarize(
        members.filter("n_shingles > 0"),
        "digest",
        first="min(doc_id)",
        size="max(n_shingles)",
        halves="first(halves)",
    )
    nodes = materialize(
        distinct_texts.withColumn("node", monotonically_increasing_id())
    )

    with scratch_space(docs.sparkSession) as persist_result:
        buckets = materialize(_find_candidate_buckets(nodes))
        shingle_sets = materialize(
            _with_shingles(
                texts, _assign_blocks(nodes, buckets, block_shingles), shingle_words
            )
        )
        roots = persist_result(
            _find_components(
                shingle_sets,
                buckets,
                Fraction(str(threshold)).limit_denominator(1_000_000),
            )
        )

    return members, derive(
        shuffled_join(nodes, roots, "node", "left"), root="coalesce(root, node)"
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: BandingConfig
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, distinct shingle count and half keys."""

    def sketch_batch(batch: pa.Array) -> pa.StructArray:
        shingle_sets = [
            shingle_set(text, shingle_words)
            for text in batch.cast(pa.binary()).to_pylist()
        ]
        half_keys = pa.array(
            [banding.keys_of(shingles) for shingles in shingle_sets],
            pa.list_(pa.int64()),
        )
        return pa.StructArray.from_arrays(
            [pa.array(map(len, shingle_sets), pa.int64()), half_keys],
            ["n_shingles", "halves"],
        )

    sketches = map_texts(sketch_batch, "struct<n_shingles: long, halves: array<long>>")
    return texts.select("doc_id", "digest", sketches.alias("sketch")).select(
        "doc_id", "digest", "sketch.*"
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node`` and ``bucket`` for every table key shared by multiple nodes, with the bucket's ``lowest`` node.

    A half key unique to one node cannot be part of a shared table key, so it is filtered out before pairs are formed.
    """
    half_keys = nodes.selectExpr("node", "explode(halves) AS half")
    duplicate_keys = summarize(half_keys, "half", nodes="count(*)").filter("nodes > 1")
    shared_half_keys = shuffled_lookup_join(
        half_keys, duplicate_keys, "half", "left_semi"
    )
    table_keys = (
        materialize(
            summarize(shared_half_keys, "node", halves="sort_array(collect_list(half))")
        )
        .repartition("node")
        .selectExpr("node", "halves", "posexplode(halves) AS (place, one)")
        .selectExpr("node", "one", "explode(slice(halves, 1, place)) AS another")
        .selectExpr("node", "xxhash64(one, another) AS bucket")
    )
    shared_buckets = summarize(
        table_keys, "bucket", lowest="min(node)", highest="max(node)"
    ).filter("lowest < highest")
    return shuffled_lookup_join(
        table_keys, shared_buckets.drop("highest"), "bucket", "inner"
    )


def _assign_blocks(
    nodes: DataFrame, buckets: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign a ``block`` to each node that has candidates, ordering nodes by the lowest node they share a bucket with.

    The first nodes of a block are also replicated to the preceding ``host_block``. This overlap connects clusters
    that span multiple blocks.
    """
    candidate_nodes = shuffled_join(
        summarize(buckets, "node", home="min(lowest)"), nodes.drop("halves"), "node"
    )
    running_totals = (
        Timeline.of(candidate_nodes, (), ("home", "node"))
        .scan(ahead=total(f"size + {_NODE_WEIGHT}"))
        .rows
    )
    blocks = running_totals.selectExpr(
        "node",
        "digest",
        "first",
        f"ahead DIV {block_shingles:d} AS block",
        f"(ahead - {block_shingles // 8}) DIV {block_shingles:d} AS host_block",
    )
    return materialize(shuffled_join(blocks, nodes.select("node", "halves"), "node"))


def _with_shingles(
    texts: DataFrame, placed: DataFrame, shingle_words: int
) -> DataFrame:
    """Add each node's shingle set. Recomputing it from one of its texts is cheaper than storing it for all texts."""

    def serialize_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = (
            shingle_set(text, shingle_words).tobytes()
            for text in batch.cast(pa.binary()).to_pylist()
        )
        return pa.array(shingle_sets, pa.binary())

    node_keys = placed.selectExpr("node", "first", "digest AS wanted")
    node_texts = shuffled_join(
        texts, node_keys, expr("digest = wanted AND doc_id <=> first")
    ).dropDuplicates(["node"])
    return shuffled_join(node_texts, placed.drop("digest", "first"), "node").select(
        "node",
        "block",
        "host_block",
        "halves",
        map_texts(serialize_shingles, "binary").alias("shingles"),
    )


def _find_components(
    shingle_sets: DataFrame, buckets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return every ``node`` of ``shingle_sets`` with the ``root`` of its connected component."""

    def merge_components(nodes: DataFrame, tiles: DataFrame) -> DataFrame:
        def find_edges(tile: pa.Table) -> pa.Table:
            return _find_spanning_edges(tile, threshold)

        members = tiles.select(
            "tile", "other_tile", "side", "root", "halves", "shingles"
        )
        edges = materialize(
            members.groupBy("tile", "other_tile").applyInArrow(
                find_edges, "node long, other long"
            )
        )
        merged_roots = connected_components(edges).selectExpr(
            "node AS root", "root AS merged"
        )
        return shuffled_lookup_join(nodes, merged_roots, "root").selectExpr(
            "node", "block", "coalesce(merged, root) AS root"
        )

    singletons = derive(shingle_sets, root="node", side="node")
    single_block_tiles = derive(
        singletons, tile="explode(sequence(host_block, block))", other_tile="-1L"
    )
    block_components = materialize(merge_components(singletons, single_block_tiles))
    cross_block_tiles = derive(
        shuffled_join(
            _blocks_to_meet(shuffled_join(buckets, block_components, "node")),
            shingle_sets,
            "node",
        ),
        tile="least(block, other_block)",
        other_tile="greatest(block, other_block)",
        side="block",
    )
    return merge_components(block_components, cross_block_tiles).drop("block")


def _blocks_to_meet(members: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and each ``other_block`` that shares a multi-component bucket with the node.

    A large cluster fills hundreds of buckets that all span the same blocks. These are deduplicated by ``spread``, a
    hash of the set of blocks.
    """
    root_ranges = summarize(
        members, "bucket", "block", least="min(root)", most="max(root)"
    )
    bucket_spans = summarize(
        root_ranges,
        "bucket",
        spread="bit_xor(xxhash64(block))",
        is_open="count(*) > 1 AND min(least) < max(most)",
    )
    unresolved = shuffled_lookup_join(
        members, bucket_spans.filter("is_open"), "bucket", "inner"
    )
    unresolved = materialize(
        unresolved.select("spread", "node", "root", "block").distinct()
    )
    blocks = unresolved.selectExpr("spread", "block AS other_block").distinct()
    node_block_pairs = shuffled_lookup_join(
        unresolved, blocks, "spread", "inner"
    ).filter("block <> other_block")
    return node_block_pairs.select("node", "root", "other_block").distinct()


def _find_spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a spanning forest over the roots of the tile's similar candidates, comparing only across sides."""
    sizes, hashes = decode_segments(tile["shingles"].to_pylist(), "u8")
    distinct_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    offsets = lengths_to_offsets(sizes)
    shingle_mask = np.zeros(len(distinct_hashes), bool)
    half_keys = (
        tile["halves"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    sides = tile["side"].to_numpy()
    roots = tile["root"].to_numpy().copy()
    edges = []

    for row in range(1, len(tile)):
        candidates = np.flatnonzero(
            (roots[:row] != roots[row]) & (sides[:row] != sides[row])
        )
        candidates = candidates[
            np.count_nonzero(half_keys[candidates] == half_keys[row], axis=1) >= 2
        ]
        if not len(candidates):
            continue
        row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
        lengths = sizes[candidates]
        shingle_mask[row_shingles] = True
        is_shared = shingle_mask[
            shingle_ids[
                np.repeat(offsets[candidates], lengths) + segment_positions(lengths)
            ]
        ]
        shingle_mask[row_shingles] = False
        intersection = np.add.reduceat(
            is_shared, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        is_similar = (
            intersection * threshold.denominator
            >= (len(row_shingles) + lengths - intersection) * threshold.numerator
        )
        if len(matched_roots := np.unique(roots[candidates[is_similar]])):
            edges += [(roots[row], root) for root in matched_roots]
            roots[np.isin(roots, matched_roots)] = roots[row]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["node", "other"]
    )
