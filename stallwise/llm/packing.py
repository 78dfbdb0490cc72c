"""Pack tokenised documents into training sequences, splitting only documents longer than one sequence.

``tokenize_and_split`` tokenises, ``pack_pieces`` assigns each piece a sequence and offset, and ``assemble_sequences``
builds the sequences. Token ids are stored as little-endian unsigned 32-bit integers in one binary value.

Packing is hierarchical. Groups of pieces are packed in parallel using best-fit decreasing (Ding et al., "Fewer
Truncations Improve Language Modeling", 2024). Nearly full bins are final. The others become the items of the next
level, which has fewer groups, until one group holds them all or no more bins can be merged.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from stallwise.llm.batches import (
    decode_segments,
    select_id_and_text,
    concat_segments,
    segment_positions,
    encode_segments,
    rebatch_by_text_size,
    slice_texts,
)
from stallwise.llm.documents import unique_column_name
from stallwise.llm.vocabularies import read_vocabulary
from stallwise.session import materialize

_BLOCK_BYTES = 5 << 20
_CACHED_BYTES = 48 << 20
_BINS_PER_GROUP = 1 << 36


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    by_words: bool = False,
) -> DataFrame:
    """Tokenise every row, append ``end_id`` and split only documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset), ``length`` and ``ids``. A null or empty text
    yields one piece containing ``end_id``. Duplicate rows each yield their own pieces, and a null id stays null.

    ``by_words`` tokenises each distinct word once, which is several times faster. It produces the same ids for
    tokenizers that drop whitespace and never merge across it; leave it off for all others.
    """
    spark = docs.sparkSession
    eos_bytes = end_id.to_bytes(4, "little")
    # Workers reuse broadcast values across tasks, so storing the encoder there also preserves its word cache.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": read_vocabulary(spark, tokenizer_file)}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_state.value["encoder"] = broadcast_state.value.get(
            "encoder"
        ) or _CachingEncoder(broadcast_state.value["definition"])
        for batch in rebatch_by_text_size(batches, _BLOCK_BYTES):
            ids = (
                encoder.by_words(batch["text"])
                if by_words
                else encoder.whole(batch["text"])
            )
            yield _split_into_pieces(
                batch["doc_id"],
                pc.binary_join_element_wise(ids, eos_bytes, b""),
                capacity,
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    nearly_full: float = 0.995,
    group_items: int = 30_000,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and ``length``.

    Every row, including duplicates, gets one position, and each sequence is filled from offset 0 without gaps. Ties on
    length are broken by ``doc_id`` and ``piece``, so the result does not depend on partitioning. A bin filled to the
    fraction ``nearly_full`` of its capacity is final. A task holds about ``group_items`` rows at a time.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    fill_col = unique_column_name(pieces, "fill")
    levels: list[DataFrame] = []
    items = pieces
    key_cols = ["doc_id", "piece"]
    num_items = pieces.count()
    num_groups = max(1, math.ceil(num_items / group_items))
    group_offset = 0
    while True:
        levels.append(
            materialize(
                _pack_level(
                    items,
                    key_cols,
                    fill_col,
                    capacity,
                    num_groups,
                    group_offset,
                    group_items,
                )
            )
        )
        if num_groups == 1:
            break
        underfull_bins = levels[-1].filter(
            (col("offset") == 0) & (col(fill_col) < nearly_full * capacity)
        )
        items = underfull_bins.select(
            col("sequence_id").alias("bin"), col(fill_col).alias("length")
        )
        key_cols = ["bin"]
        num_remaining, min_length = items.agg(count("*"), F.min("length")).first()
        if (
            num_remaining < 2
            or 2 * min_length > capacity
            or (num_remaining == num_items and len(levels) > 1)
        ):
            break
        num_items, num_groups, group_offset = (
            num_remaining,
            math.ceil(num_remaining / group_items),
            group_offset + num_groups,
        )
    return reduce(
        _merge_packing_levels, (level.drop(fill_col) for level in reversed(levels))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, and its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_fit(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item in order to the fullest bin it fits in. Returns item bins, item offsets and bin fill levels."""
    bins, offsets, fills = [], [], []
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    for length in lengths:
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"A piece has length {length}; it must be between 1 and {capacity}."
            )
        idx = bisect_left(free_sizes, length)
        if idx == len(free_sizes):
            bin_id = len(fills)
            fills.append(0)
        else:
            bin_id = bins_by_free_size[free_sizes[idx]].pop()
            if not bins_by_free_size[free_sizes[idx]]:
                del free_sizes[idx]
        bins.append(bin_id)
        offsets.append(fills[bin_id])
        fills[bin_id] += length
        free_size = capacity - fills[bin_id]
        if not bins_by_free_size[free_size]:
            insort(free_sizes, free_size)
        bins_by_free_size[free_size].append(bin_id)
    return np.array(bins), np.array(offsets), np.array(fills)


def _pack_level(
    items: DataFrame,
    key_cols: list[str],
    fill_col: str,
    capacity: int,
    num_groups: int,
    group_offset: int,
    group_items: int,
) -> DataFrame:
    """Pack each hash group. Adds the bin as ``sequence_id``, the item's ``offset`` and the bin fill as ``fill_col``."""
    group_col = unique_column_name(items, "group")
    sort_keys = [("length", "descending"), *((name, "ascending") for name in key_cols)]
    added_cols = ("sequence_id", "offset", fill_col)

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_bin = (group_offset + key[0].as_py()) * _BINS_PER_GROUP
        for table in _rebatch_rows(batches, 2 * group_items):
            table = table.drop_columns(group_col).sort_by(sort_keys)
            bins, offsets, fills = best_fit(table["length"].to_pylist(), capacity)
            for name, values in zip(
                added_cols, (first_bin + bins, offsets, fills[bins])
            ):
                table = table.append_column(name, pa.array(values, pa.int64()))
            first_bin += len(fills)
            yield from table.to_batches()

    schema = StructType(
        [*items.schema, *(StructField(name, LongType()) for name in added_cols)]
    )
    bucketed = items.withColumn(
        group_col, pmod(xxhash64(*key_cols, "length"), num_groups)
    )
    return bucketed.groupBy(group_col).applyInArrow(pack_group, schema)


def _rebatch_rows(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Yield a group as one table, or as several if duplicate rows have skewed it beyond ``limit`` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= limit:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _merge_packing_levels(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Remap the items of ``lower`` to the sequences and offsets that ``upper`` assigned to their bins."""
    target_col = unique_column_name(lower, "move")
    bin_targets = upper.select(
        col("bin").alias("sequence_id"),
        struct("sequence_id", "offset").alias(target_col),
    )
    remapped_cols = {
        "sequence_id": coalesce(f"{target_col}.sequence_id", "sequence_id"),
        "offset": col("offset") + coalesce(f"{target_col}.offset", lit(0)),
    }
    return (
        lower.join(bin_targets, "sequence_id", "left")
        .withColumns(remapped_cols)
        .to(lower.schema)
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.Array, capacity: int
) -> pa.RecordBatch:
    doc_lengths, token_ids = decode_segments(ids.to_pylist(), "<u4")
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(ids)), piece_counts)
    piece = segment_positions(piece_counts)
    start = piece * capacity
    length = np.minimum(capacity, doc_lengths[doc_index] - start)
    columns = [
        doc_ids.take(doc_index),
        piece.astype(np.int32),
        start,
        length,
        encode_segments(length, token_ids, "<u4"),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


class _CachingEncoder:
    """A tokenizer that returns binary-packed ids and caches them for the first words it sees, up to a size limit."""

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism, as Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())

    def whole(self, texts: pa.Array) -> pa.Array:
        encoded_chunks = [pa.array([], pa.binary())]
        for row_slice in slice_texts(texts, 1 << 16):
            encodings = self.tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            encoded_chunks.append(
                encode_segments(
                    ids.value_lengths().to_numpy(), ids.values.to_numpy(), "<u4"
                )
            )
        return pa.concat_arrays(encoded_chunks)

    def by_words(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        cached_word_indices = pc.index_in(self.words, dict_encoded.dictionary)
        is_new = np.ones(len(dict_encoded.dictionary), bool)
        is_new[cached_word_indices.drop_null().to_numpy()] = False
        new_words = dict_encoded.dictionary.filter(is_new)

        cache_positions = np.empty(len(is_new), np.int64)
        cache_positions[cached_word_indices.drop_null().to_numpy()] = (
            pc.indices_nonzero(cached_word_indices.is_valid()).to_numpy()
        )
        cache_positions[is_new] = len(self.words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self.ids, self.whole(new_words)])
        if self.words.nbytes + self.ids.nbytes < _CACHED_BYTES:
            self.words, self.ids = pa.concat_arrays([self.words, new_words]), ids
        return concat_segments(
            ids.take(cache_positions[dict_encoded.indices.to_numpy()]),
            words.value_lengths().to_numpy(),
        )
