"""Helpers for joining results back to documents and collecting size-limited training samples."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from stallwise.llm.batches import sanitize_text

MAX_BROADCAST_IDS = 2_000_000


def document_key() -> Column:
    """Build a join key that identifies a document even when ids are duplicated or null.

    Rows with the same id and text share a key. Keys sort by id, with nulls last.
    """
    doc_id = col("doc_id").cast("long")
    key = struct(doc_id.isNull(), coalesce(doc_id, lit(0)), xxhash64(sanitize_text()))
    # Match the nullable fields of a key read from Parquet, so joins need no cast and can reuse the partitioning.
    return key.cast("struct<unnamed: boolean, id: long, text_hash: long>")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``. Small id sets are broadcast to avoid shuffling text."""
    ids = ids.select("doc_id")
    return docs.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids,
        "doc_id",
        "left_semi",
    )


def sample_by_hash(rows: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` distinct rows with the lowest values in the 64-bit hash column ``draw``.

    Hashes are uniform, so prefiltering to about twice ``count`` rows avoids shuffling or collecting the rest.
    """
    num_distinct = rows.agg(approx_count_distinct("draw")).first()[0]
    cutoff = min(2**64 * (2 * count + 100) // max(1, num_distinct), 2**64 - 1) - 2**63
    return rows.filter(col("draw") <= cutoff).distinct().orderBy("draw").limit(count)


def collect_training_sample(
    labelled_docs: DataFrame, label_col: str, max_documents: int, max_bytes: int
) -> pa.Table:
    """Collect distinct, untruncated texts and their labels, up to ``max_documents`` and ``max_bytes``.

    Texts are sampled in hash order, so the sample does not depend on partitioning. Duplicates with
    conflicting labels get the maximum label.
    """
    rows = labelled_docs.select(sanitize_text().alias("text"), label_col).withColumn(
        "draw", xxhash64("text")
    )
    candidates = sample_by_hash(
        rows.select("draw", octet_length("text")), max_documents
    )
    sampled_hashes, remaining_bytes = [], max_bytes
    for text_hash, size in candidates.collect():
        if size <= remaining_bytes:
            sampled_hashes.append(text_hash)
            remaining_bytes -= size
    hashes_df = labelled_docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sampled_hashes, pa.int64())})
    )
    sampled = rows.join(broadcast(hashes_df), "draw", "left_semi")
    return (
        sampled.groupBy("draw", "text")
        .agg(F.max(label_col).alias(label_col))
        .toArrow()
        .sort_by("draw")
        .drop_columns("draw")
    )
