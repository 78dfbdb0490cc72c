"""Token alignment between two tokenizers, for cross-tokenizer distillation and vocabulary transfer.

Both tokenizations cover the same bytes, so each token is a byte interval. Overlapping intervals are merged by sorting
on start offset and tracking the running maximum of the end offsets: a *group* ends where the next start reaches that
maximum. Within a group, every A token is *linked* to every B token.

Texts are processed in blocks. Each block aligns its distinct words once, computes the document frequency of each linked
token id pair, and is materialized. Only these pre-aggregated counts are shuffled, one row per block and pair, so a very
frequent word does not create a hot key. The corpus-wide counts are then joined back to the blocks, which do not need to
be tokenized again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from stallwise.llm.batches import (
    select_id_and_text,
    concat_segments,
    lengths_to_offsets,
    segment_positions,
    release_memory,
    estimate_shard_count,
    slice_by_size,
    rebatch_by_text_size,
)
from stallwise.llm.bundles import pack_columns, unpack_columns
from stallwise.llm.tokenizer_pair import TokenizerPair, WordTokens, split_words
from stallwise.operators.frames import derive, summarize
from stallwise.session import materialize, materialize_bucketed

_ID_BITS = 32
_CHUNK_SIZE = 1 << 18
_MAX_BUCKETS = 100_000
_DOCUMENTS_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
_SPANS_SCHEMA = (
    "doc_id long, place long, start long, end long, a_ids array<int>, b_ids array<int>"
)


class Alignment(NamedTuple):
    """Alignment result: ``documents`` has one row per input row, ``links`` one per distinct linked token id pair."""

    documents: DataFrame
    links: DataFrame


class TokenGroups(NamedTuple):
    """Number of consecutive tokens from each tokenizer in each group."""

    a_sizes: np.ndarray
    b_sizes: np.ndarray


def align_tokenizers(
    docs: DataFrame, tokenizers: TokenizerPair, block_bytes: int = 12 << 20
) -> Alignment:
    """Encode each text with both tokenizers and align the tokens.

    Texts are encoded in full with a leading space. Special tokens are treated as ordinary text.

    ``links`` has ``a_id``, ``b_id``, ``documents`` (the pair's document frequency) and ``is_best`` (true if no other
    pair with that A id has a higher document frequency). ``documents`` has ``doc_id``, the token counts ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair has ``is_best`` set), ``count_sum`` (document
    frequency summed over its links) and ``groups``, the token ids formatted as ``a1,a2|b1;a3|b2,b3``.

    Each row is treated as a separate document, including duplicate rows and rows with null ids. A text that is null,
    empty or not encoded losslessly by both tokenizers gets zero counts and an empty ``groups``. ``block_bytes`` does
    not affect the result.
    """
    texts = select_id_and_text(docs)
    widths = tuple(
        pc.binary_length(vocab).to_numpy()
        for vocab in (tokenizers.a_bytes, tokenizers.b_bytes)
    )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _encode_block(batch, tokenizers, widths)
            for batch in rebatch_by_text_size(batches, block_bytes)
        )

    def summarize_block(blocks: pa.Table, pair_counts: pa.Table) -> pa.Table:
        block = _EncodedBlock.unpacked(blocks["payload"][0].as_py(), widths)
        document_rows = _build_document_rows(
            block, blocks["doc_ids"][0].values, pair_counts.sort_by("pair")
        )
        release_memory()
        return document_rows

    blocks = texts.mapInArrow(
        encode_blocks,
        "doc_ids array<long>, payload binary, pairs array<long>, holders array<long>",
    )
    num_buckets = estimate_shard_count(texts, 4 * block_bytes, _MAX_BUCKETS)
    blocks = materialize_bucketed(
        blocks.withColumn("block", monotonically_increasing_id()), "block", num_buckets
    )
    partial_counts = blocks.selectExpr(
        "inline(arrays_zip(pairs, holders)) AS (pair, holders)"
    )
    counts = derive(
        summarize(partial_counts, "pair", documents="sum(holders)"),
        a_id=f"int(shiftright(pair, {_ID_BITS}))",
    )
    counts = materialize(
        derive(counts, is_best="documents = max(documents) OVER (PARTITION BY a_id)")
    )

    block_pairs = blocks.selectExpr("block AS asker", "explode(pairs) AS pair")
    counts_by_block = block_pairs.join(
        counts.drop("a_id").hint("merge"), "pair"
    ).groupBy("asker")
    cogrouped = (
        blocks.select("block", "doc_ids", "payload")
        .groupBy("block")
        .cogroup(counts_by_block)
    )
    return Alignment(
        cogrouped.applyInArrow(summarize_block, _DOCUMENTS_SCHEMA),
        counts.selectExpr(
            "a_id", f"int(pair % {1 << _ID_BITS}) AS b_id", "documents", "is_best"
        ),
    )


def group_spans(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Explode aligned ``documents``, or any subset, into one row per group, for a span-level loss between two models.

    Each row has ``doc_id``, the group's zero-based index ``place``, its ``start`` and exclusive ``end`` as UTF-8 byte
    offsets into the space-prefixed text, and its ``a_ids`` and ``b_ids``. Documents without tokens produce no rows, and
    duplicate documents produce duplicate rows. Extra columns are ignored, and no shuffle is required.
    """
    a_widths = pc.binary_length(tokenizers.a_bytes).to_numpy()

    def explode_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pc.split_pattern(batch["groups"], ";")
            counts, sides = pc.list_value_length(groups).to_numpy(), pc.split_pattern(
                groups.flatten(), "|"
            )
            a, b = (
                pc.split_pattern(pc.list_element(sides, side), ",").cast(
                    pa.list_(pa.int32())
                )
                for side in (0, 1)
            )
            widths = _segment_sum(
                a_widths[a.flatten().to_numpy()], pc.list_value_length(a).to_numpy()
            )
            byte_offsets = lengths_to_offsets(widths)[:-1]
            starts = byte_offsets - np.repeat(
                byte_offsets[lengths_to_offsets(counts)[:-1]], counts
            )
            doc_ids = batch["doc_id"].take(pc.list_parent_indices(groups))
            columns = [
                doc_ids,
                segment_positions(counts).astype(np.int64),
                starts,
                starts + widths,
                a,
                b,
            ]
            yield pa.record_batch(
                columns, [column.split()[0] for column in _SPANS_SCHEMA.split(", ")]
            )

    return (
        documents.filter("groups <> ''")
        .select("doc_id", "groups")
        .mapInArrow(explode_spans, _SPANS_SCHEMA)
    )


def coalesce_intervals(a_widths: np.ndarray, b_widths: np.ndarray) -> TokenGroups:
    """Merge two tokenizations of the same bytes into groups of overlapping tokens, given each token's byte width."""
    ends = np.concatenate([np.cumsum(a_widths), np.cumsum(b_widths)])
    starts = ends - np.concatenate([a_widths, b_widths])
    is_b = np.arange(len(ends)) >= len(a_widths)
    order = np.lexsort([is_b, starts])
    prev_max_end = np.concatenate([[0], np.maximum.accumulate(ends[order])])[:-1]
    bounds = np.append(np.flatnonzero(starts[order] >= prev_max_end), len(order))
    b_sizes = np.diff(lengths_to_offsets(is_b[order])[bounds])
    return TokenGroups(np.diff(bounds) - b_sizes, b_sizes)


@dataclass(frozen=True)
class _AlignedWords:
    """A chunk of distinct words with their tokens and groups. ``owns`` maps each group to the index of its word."""

    a: WordTokens
    b: WordTokens
    groups: TokenGroups
    owns: np.ndarray

    @classmethod
    def aligned(
        cls, a: WordTokens, b: WordTokens, widths: tuple[np.ndarray, np.ndarray]
    ) -> _AlignedWords:
        groups = coalesce_intervals(widths[0][a.ids], widths[1][b.ids])
        word_indices = np.repeat(np.arange(len(a.counts)), a.counts)
        return cls(a, b, groups, word_indices[lengths_to_offsets(groups.a_sizes)[:-1]])

    @property
    def group_counts(self) -> np.ndarray:
        return np.bincount(self.owns, minlength=len(self.a.counts))

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the number of linked pairs per word, the id pairs packed into integers, and each pair's link count.

        Tokenizers can stay misaligned across an entire run of one repeated character. Duplicate ids within a group are
        therefore counted before pairing, so such a run produces a few pairs rather than a quadratic number.
        """
        (a_sizes, a_ids, a_freqs), (b_sizes, b_ids, b_freqs) = map(
            _count_values_per_segment, self.groups, (self.a.ids, self.b.ids)
        )
        fanout = np.repeat(b_sizes, a_sizes)
        b_idx = np.repeat(
            np.repeat(lengths_to_offsets(b_sizes)[:-1], a_sizes), fanout
        ) + segment_positions(fanout)
        pairs = np.repeat(a_ids << _ID_BITS, fanout) | b_ids[b_idx]
        return (
            _segment_sum(a_sizes * b_sizes, self.group_counts),
            pairs,
            np.repeat(a_freqs, fanout) * b_freqs[b_idx],
        )

    def listed(self, id_strings: pa.Array) -> pa.Array:
        """Format each word's groups as a string, with a semicolon before every group.

        ``id_strings`` has three entries per token id, prefixed with ``,``, ``;`` and ``|`` respectively.
        """
        a_sizes, b_sizes = self.groups
        is_b = np.repeat(
            np.tile([False, True], len(a_sizes)), np.column_stack(self.groups).ravel()
        )
        string_indices = np.empty(len(is_b), np.int64)
        string_indices[~is_b], string_indices[is_b] = 3 * self.a.ids, 3 * self.b.ids
        group_starts = lengths_to_offsets(a_sizes + b_sizes)[:-1]
        string_indices[group_starts] += 1
        string_indices[group_starts + a_sizes] += 2
        return concat_segments(
            id_strings.take(string_indices), self.a.counts + self.b.counts
        )


@dataclass(frozen=True)
class _EncodedBlock:
    """A dictionary-encoded block of documents, with the tokens of each distinct word.

    ``occurrences`` holds the word indices of all documents, and ``lengths`` the number of words in each document.
    """

    lengths: np.ndarray
    occurrences: np.ndarray
    a: WordTokens
    b: WordTokens
    widths: tuple[np.ndarray, np.ndarray]

    @classmethod
    def unpacked(
        cls, payload: bytes, widths: tuple[np.ndarray, np.ndarray]
    ) -> _EncodedBlock:
        lengths, occurrences, *tokens = unpack_columns(payload)
        return cls(
            lengths,
            occurrences,
            WordTokens(*tokens[:2]),
            WordTokens(*tokens[2:]),
            widths,
        )

    def packed(self) -> bytes:
        return pack_columns(self.lengths, self.occurrences, *self.a, *self.b)

    def words(self) -> Iterator[_AlignedWords]:
        """Yield all distinct words, aligned, in chunks bounded by token count."""
        token_offsets = lengths_to_offsets(self.a.counts), lengths_to_offsets(
            self.b.counts
        )
        for chunk in list(
            slice_by_size(self.a.counts + self.b.counts, _CHUNK_SIZE)
        ) or [slice(0, 0)]:
            a, b = (
                WordTokens(
                    tokens.counts[chunk],
                    tokens.ids[offsets[chunk.start] : offsets[chunk.stop]],
                )
                for tokens, offsets in zip((self.a, self.b), token_offsets)
            )
            yield _AlignedWords.aligned(a, b, self.widths)

    def documents(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield ``(slice, lengths, occurrences)`` for chunks of documents bounded by word count."""
        offsets = lengths_to_offsets(self.lengths)
        for chunk in slice_by_size(self.lengths + 1, _CHUNK_SIZE // 2):
            yield chunk, self.lengths[chunk], self.occurrences[
                offsets[chunk.start] : offsets[chunk.stop]
            ]


def _encode_block(
    batch: pa.RecordBatch,
    tokenizers: TokenizerPair,
    widths: tuple[np.ndarray, np.ndarray],
) -> pa.RecordBatch:
    """Encode a block as one row: ``doc_ids``, ``payload``, linked ``pairs`` and ``holders`` (document frequencies)."""
    words, lengths = split_words(batch["text"])
    words = words.dictionary_encode()
    a, b = tokenizers.encode(words.dictionary)
    occurrences = words.indices.to_numpy()
    is_lossless = _segment_sum((a.counts == 0)[occurrences], lengths) == 0
    block = _EncodedBlock(
        lengths * is_lossless,
        occurrences[np.repeat(is_lossless, lengths)],
        a,
        b,
        widths,
    )
    pairs, doc_freqs = _count_pair_documents(block)
    list_arrays = (
        pa.ListArray.from_arrays([0, len(values)], values)
        for values in (batch["doc_id"], pairs, doc_freqs)
    )
    columns = dict(
        zip(("doc_ids", "pairs", "holders"), list_arrays), payload=[block.packed()]
    )
    return pa.record_batch(columns).select(["doc_ids", "payload", "pairs", "holders"])


def _count_pair_documents(block: _EncodedBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's linked pairs in ascending order, and the document frequency of each."""
    sizes, word_pairs = map(
        np.concatenate, zip(*(words.links()[:2] for words in block.words()))
    )
    word_pairs = pa.array(word_pairs).dictionary_encode()
    pairs = word_pairs.dictionary.to_numpy()
    codes = word_pairs.indices.to_numpy()
    offsets = lengths_to_offsets(sizes)
    doc_freqs = np.zeros(len(pairs), np.int64)
    for _, lengths, occurrences in block.documents():
        lengths, word_ids, _ = _count_values_per_segment(lengths, occurrences)
        doc_codes = codes[
            np.repeat(offsets[word_ids], sizes[word_ids])
            + segment_positions(sizes[word_ids])
        ]
        doc_freqs += np.bincount(
            _count_values_per_segment(
                _segment_sum(sizes[word_ids], lengths), doc_codes
            )[1],
            minlength=len(pairs),
        )
    order = np.argsort(pairs)
    order = order[doc_freqs[order] > 0]
    return pairs[order], doc_freqs[order]


def _build_document_rows(
    block: _EncodedBlock, doc_ids: pa.Array, pair_counts: pa.Table
) -> pa.Table:
    """Build one output row per document in the block, given the corpus-wide ``pair_counts`` sorted by pair."""
    # A word that occurs only in texts without tokens may have pairs that were never counted. Its stats are never used.
    sorted_pairs = pair_counts["pair"].to_numpy()
    doc_freqs, is_best = (
        np.append(pair_counts[name].to_numpy(), 0) for name in ("documents", "is_best")
    )
    token_ids = range(max(map(len, block.widths)))
    id_strings = pa.array(
        [b"%c%d" % (sep, token_id) for token_id in token_ids for sep in b",;|"],
        pa.binary(),
    )

    word_stats, word_groups = [], []
    for words in block.words():
        sizes, pairs, link_counts = words.links()
        pair_idx = np.searchsorted(sorted_pairs, pairs)
        sums = (
            _segment_sum(link_counts * weight, sizes)
            for weight in (1, is_best[pair_idx], doc_freqs[pair_idx])
        )
        word_stats.append([words.a.counts, words.b.counts, words.group_counts, *sums])
        word_groups.append(words.listed(id_strings))
    word_stats, word_groups = list(
        map(np.concatenate, zip(*word_stats))
    ), pa.concat_arrays(word_groups)

    batches = []
    column_names = [column.split()[0] for column in _DOCUMENTS_SCHEMA.split(", ")]
    for chunk, lengths, occurrences in block.documents():
        groups = pc.ascii_ltrim(
            concat_segments(word_groups.take(occurrences), lengths).cast(pa.string()),
            ";",
        )
        sums = (_segment_sum(stat[occurrences], lengths) for stat in word_stats)
        batches.append(pa.record_batch([doc_ids[chunk], *sums, groups], column_names))
    return pa.Table.from_batches(batches)


def _count_values_per_segment(
    lengths: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each segment of 32-bit values, return its distinct count, its distinct values and their frequencies."""
    keys = np.sort(np.repeat(np.arange(len(lengths)) << _ID_BITS, lengths) | values)
    key_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    segment_ids, distinct_values = np.divmod(keys[key_starts], 1 << _ID_BITS)
    return (
        np.bincount(segment_ids, minlength=len(lengths)),
        distinct_values,
        np.diff(key_starts, append=len(keys)),
    )


def _segment_sum(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])
