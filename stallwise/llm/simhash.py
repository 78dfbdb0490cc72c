"""Near-duplicate detection by SimHash (Charikar, 2002; Manku et al., 2007).

Fingerprints are deduplicated before the search, so any number of exact copies costs a single row. Distinct
fingerprints are linked by ``pigeonhole`` and grouped into connected components; no link is dropped.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from stallwise.llm.batches import map_texts
from stallwise.llm.documents import document_key, unique_column_name
from stallwise.llm.pigeonhole import link_fingerprints, plan_partitions
from stallwise.operators.components import connected_components
from stallwise.operators.frames import lookup_join
from stallwise.session import materialize, enable_skew_join_optimization

HASH_SEED = 42

_HASH_CHUNK_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash as a signed long: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_CHUNK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row, including duplicates.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest id
    in the row's connected component, and is null only if every id in the component is null. Null, empty and blank
    texts have fingerprint 0, which is treated like any other fingerprint.
    """
    doc_fingerprints, clusters = _cluster_documents(docs, shingle_words, max_distance)
    return lookup_join(doc_fingerprints, clusters, "fingerprint").selectExpr(
        "if(key.unnamed, NULL, key.id) AS doc_id",
        "fingerprint",
        "if(leader.unnamed, NULL, leader.id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row with the smallest id from each near-duplicate group, preserving all columns."""
    _, clusters = _cluster_documents(docs, shingle_words, max_distance)
    key = unique_column_name(docs, "key")
    canonical_keys = clusters.filter("first = leader").select(col("leader").alias(key))
    return (
        docs.withColumn(key, document_key())
        .join(canonical_keys, key)
        .dropDuplicates([key])
        .drop(key)
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster documents by fingerprint and return two DataFrames.

    The first has each row's key and fingerprint. The second has one row per fingerprint, with its smallest key
    (``first``) and the smallest key in its cluster (``leader``).
    """
    enable_skew_join_optimization(docs.sparkSession)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    members = docs.select(
        document_key().alias("key"),
        map_texts(fingerprint_batch, "long").alias("fingerprint"),
    )
    members = materialize(members)
    distinct = materialize(
        members.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    edges = materialize(
        link_fingerprints(
            distinct, plan_partitions(distinct, max_distance), max_distance
        )
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(components, "fingerprint")
    representatives = lookup_join(
        components, linked.groupBy("root").agg(F.min("first").alias("leader")), "root"
    )
    clusters = distinct.join(representatives.drop("root"), "fingerprint", "left")
    return members, clusters.withColumn("leader", coalesce("leader", "first"))
