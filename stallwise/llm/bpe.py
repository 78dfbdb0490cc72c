"""Byte-level BPE that encodes each distinct word in the corpus only once.

1. Blocks of documents are split into pre-tokens and dictionary-encoded. Each block stores a layout (the dictionary
   index at each position) and emits each distinct word once, so frequent words do not cause skew.
2. Words are hash-partitioned into buckets. Each distinct word is encoded once, and its token ids are returned to
   every block that contains it.
3. The token ids are joined back to the layouts, which are never shuffled, and documents are reassembled by position.

Token ids are stored as little-endian unsigned 32-bit integers in a single binary value.
"""

from __future__ import annotations

import heapq
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array

from stallwise.llm.batches import (
    SLICE_BYTES,
    memory_releasing_arrow_udf,
    decode_segments,
    select_id_and_text,
    concat_segments,
    lengths_to_offsets,
    release_memory,
    estimate_shard_count,
    slice_by_size,
    encode_segments,
    rebatch_by_text_size,
    slice_texts,
)
from stallwise.llm.bundles import groups, pack_columns, unpack_columns
from stallwise.llm.pretokens import PreTokenizer
from stallwise.session import materialize_bucketed

# Matches contractions; runs of letters, digits or other symbols with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TEXT_BYTES_PER_BUCKET = 32 << 20
_MAX_BUCKETS = 1 << 16
_EXPLODED_SCHEMA = pa.schema(
    {
        "block": "int64",
        "doc_ids": pa.list_(pa.int64()),
        "layout": "binary",
        "bucket": "int64",
        "payload": "binary",
    }
)


def encode_documents(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = 16 << 20,
    max_word_buckets: int = 4096,
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``ids`` and ``n_tokens`` for each input row.

    Duplicate rows and null ``doc_id`` values are preserved. Each match of ``pattern``, which must have no capturing
    groups, is encoded independently. There are no special tokens. A null or empty text produces no token ids. Each
    task holds ``block_bytes`` of text in memory, or a single document if it is larger.

    The number of distinct words grows much more slowly than the corpus, so word buckets are capped at
    ``max_word_buckets``. Each block shuffles at most that many rows, regardless of corpus size. Neither size
    parameter affects the result.
    """
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(
            f"A byte-level vocabulary needs a token for every byte; {len(missing)} have none."
        )
    texts = select_id_and_text(docs)
    num_buckets = estimate_shard_count(texts, _TEXT_BYTES_PER_BUCKET, _MAX_BUCKETS)
    # Blocks depend on row order, so materialize them to keep downstream task retries deterministic.
    exploded = _explode_blocks(
        texts, pattern, block_bytes, min(num_buckets, max_word_buckets)
    )
    exploded = materialize_bucketed(exploded, "block", num_buckets)
    layouts = exploded.filter("bucket IS NULL").select("block", "doc_ids", "layout")
    words = exploded.filter("bucket IS NOT NULL").select("block", "bucket", "payload")

    sorted_payloads = sort_array(collect_list(F.struct("bucket", "payload")))["payload"]
    encoded_words = _encode_words(words, ranks).repartition(num_buckets, "block")
    word_ids = encoded_words.groupBy("block").agg(sorted_payloads.alias("word_ids"))
    encoded = layouts.join(word_ids, "block", "left").mapInArrow(
        _reassemble_documents, "doc_id long, ids binary"
    )
    return encoded.withColumn("n_tokens", expr("length(ids) div 4"))


def decode_documents(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add a ``decoded`` column with the bytes for each row's ``ids``, or null if ``ids`` is null or has an unknown id.

    The id-to-bytes lookup table is bounded by the vocabulary size, so it is sent to every task for a map-side lookup.
    """
    token_ids = pa.array(ranks.values(), pa.uint32())
    token_bytes = pa.array(ranks.keys(), pa.binary())

    @memory_releasing_arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in slice_texts(ids.fill_null(b"")):
            counts, values = decode_segments(
                ids[row_slice].fill_null(b"").to_pylist(), "<u4"
            )
            decoded = concat_segments(
                token_bytes.take(pc.index_in(values, token_ids)), counts
            )
            chunks.append(pc.if_else(ids[row_slice].is_valid(), decoded, None))
        return pa.concat_arrays(chunks)

    return encoded.withColumn("decoded", decode("ids"))


def merge_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first, in O(n log n) time."""
    if word in ranks:
        return [ranks[word]]
    length, get_rank = len(word), ranks.get
    ends = list(range(1, length + 2))
    prev_starts = list(range(-1, length))
    heap = [
        (rank, i, i + 2)
        for i in range(length - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if middle < 0 or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, -1, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < length and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [
        ranks[word[start : ends[start]]] for start in range(length) if ends[start] > 0
    ]


def _explode_blocks(
    texts: DataFrame, pattern: str, block_bytes: int, num_buckets: int
) -> DataFrame:
    """Explode each block into one layout row (with a null bucket) and one row of distinct words per bucket."""
    pre_tokenizer = PreTokenizer(pattern)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, docs in enumerate(
            rebatch_by_text_size(batches, block_bytes), first_block_id
        ):
            words, word_indices, words_per_doc = _dictionary_encode_words(
                docs["text"], pre_tokenizer
            )
            bucket_ids = (
                np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % num_buckets
            )
            layout_row = {
                "doc_ids": docs["doc_id"].to_pylist(),
                "layout": pack_columns(words_per_doc, word_indices, bucket_ids),
            }
            word_rows = [
                {
                    "bucket": key,
                    "payload": pack_columns(*decode_segments(words[idx], "u1")),
                }
                for key, idx in groups(bucket_ids)
            ]
            yield pa.RecordBatch.from_pylist(
                [{"block": block_id, **row} for row in (layout_row, *word_rows)],
                _EXPLODED_SCHEMA,
            )

    return texts.mapInArrow(
        explode,
        "block long, doc_ids array<long>, layout binary, bucket long, payload binary",
    )


def _dictionary_encode_words(
    texts: pa.Array, pre_tokenizer: PreTokenizer
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pre-tokens, the dictionary index at each position, and the pre-token count of each text.

    Frequent words get small indices, which keeps the packed layout small.
    """
    word_to_code: dict[str, int] = defaultdict(count().__next__)
    codes = [
        np.fromiter(map(word_to_code.__getitem__, words), np.int32)
        for words in pre_tokenizer.split(texts)
    ]
    words_per_text, codes = np.array(
        [len(text_codes) for text_codes in codes]
    ), np.concatenate(codes)
    word_counts = pa.table(
        {"count": np.bincount(codes), "word": pa.array(list(word_to_code), pa.binary())}
    )
    word_to_code.clear()
    order = pc.sort_indices(
        word_counts, [("count", "descending"), ("word", "ascending")]
    )
    code_to_index = np.argsort(order.to_numpy()).astype(np.int32)
    return (
        word_counts["word"].take(order).to_numpy(),
        code_to_index[codes],
        words_per_text,
    )


def _encode_words(words: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Replace each row's words with their token ids. A task caches only the distinct words of one bucket."""

    def encode_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[bytes, bytes] = {}

        def encode_payload(payload: pa.Scalar) -> bytes:
            payload_words = encode_segments(
                *unpack_columns(payload.as_py()), "u1"
            ).to_numpy(zero_copy_only=False)
            for word in payload_words:
                if word not in cache:
                    ids = merge_word(word, ranks)
                    cache[word] = struct.pack(f"<{len(ids)}I", *ids)
            return pack_columns(
                *decode_segments([cache[word] for word in payload_words], "<u4")
            )

        for batch in batches:
            yield batch.set_column(
                2,
                "payload",
                pa.array(map(encode_payload, batch["payload"]), pa.binary()),
            )

    return words.groupBy("bucket").applyInArrow(encode_bucket, words.schema)


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, layout, payloads in zip(
            batch["doc_ids"], batch["layout"], batch["word_ids"]
        ):
            words_per_doc, word_indices, bucket_ids = unpack_columns(layout.as_py())
            ids_by_bucket = [
                encode_segments(*unpack_columns(payload), "<u4")
                for payload in payloads.as_py() or ()
            ]
            inverse_order = np.argsort(np.argsort(bucket_ids, kind="stable"))
            ids_by_word = (
                pa.chunked_array(ids_by_bucket, pa.binary())
                .combine_chunks()
                .take(inverse_order)
            )
            offsets = lengths_to_offsets(words_per_doc)
            for doc_slice in slice_by_size(words_per_doc + 1, SLICE_BYTES // 4):
                ids = ids_by_word.take(
                    word_indices[offsets[doc_slice.start] : offsets[doc_slice.stop]]
                )
                yield pa.record_batch(
                    [
                        doc_ids.values[doc_slice],
                        concat_segments(ids, words_per_doc[doc_slice]),
                    ],
                    ["doc_id", "ids"],
                )
            release_memory()
