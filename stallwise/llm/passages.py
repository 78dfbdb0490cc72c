"""Find every long window of words that also occurs in an earlier document, regardless of line boundaries.

Grouping the digests of all windows would shuffle one row per word. Winnowing (Schleimer et al., 2003) instead gives
each window an *anchor*, a short n-gram selected by its content, so equal windows have equal anchors. Consecutive
windows with the same anchor form a *segment*, and one row per segment is enough to classify nearly all of them:

- A segment whose anchor occurs nowhere else has no duplicate windows.
- A segment that occurs verbatim in an earlier document has only duplicate windows.
- Only where different segments share an anchor, as at the ends of a quotation, are their windows grouped individually.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    inline_outer,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from stallwise.llm.batches import (
    memory_releasing_arrow_udf,
    map_texts,
    lengths_to_offsets,
    segment_positions,
    sanitize_text,
)
from stallwise.llm.documents import document_key, filter_by_ids
from stallwise.operators.components import splitmix64
from stallwise.operators.frames import lookup_join
from stallwise.session import materialize

_SEGMENTS_TYPE = "array<struct<anchor: long, digest: long, first: int, end: int>>"
_WINDOWS_TYPE = "array<struct<digest: long, first: int>>"
_WINDOW_CHUNK_SIZE = 1 << 16


def normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


def find_duplicate_ranges(docs: DataFrame, owner: Column, min_words: int) -> DataFrame:
    """Return ``echoes`` per document ``key``: word ranges covering exactly the windows seen in an earlier document.

    ``owner`` is a struct that orders the documents and holds the document key in its ``key`` field. Ranges run from
    ``first`` (inclusive) to ``end`` (exclusive).
    """
    classified = materialize(
        _classify_segments(_find_candidate_segments(docs, owner, min_words))
    )
    windows = _explode_windows(docs, classified.filter("size(doubtful) > 0"), min_words)
    first_occurrences = windows.groupBy("digest").agg(
        F.min("owner")["key"].alias("earliest"), count("*").alias("uses")
    )
    duplicate_windows = lookup_join(
        windows, first_occurrences.filter("uses > 1"), "digest", "inner"
    ).filter("owner.key <> earliest")
    return (
        duplicate_windows.select(
            "owner.key", "first", (col("first") + min_words).alias("end")
        )
        .unionByName(classified.select("owner.key", inline("repeated")))
        .groupBy("key")
        .agg(sort_array(collect_set(struct("first", "end"))).alias("echoes"))
        .withColumn("echoes", _merged(col("echoes")))
    )


def word_ranges_to_offsets(
    text: str, word_ranges: Iterable[dict]
) -> list[tuple[int, int]]:
    """Convert word ranges to character offsets, including each range's trailing whitespace."""
    starts = [*(word.start() for word in re.finditer(r"\S+", text)), len(text)]
    return [
        (starts[word_range["first"]], starts[word_range["end"]])
        for word_range in word_ranges
    ]


def _find_candidate_segments(
    docs: DataFrame, owner: Column, min_words: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""

    def extract_segments(texts: pa.Array) -> pa.Array:
        return _to_struct_lists(
            [
                _segment_by_anchor(_hash_words(text), min_words)
                for text in texts.to_pylist()
            ]
        )

    doc_segments = docs.select(
        owner.alias("owner"),
        map_texts(extract_segments, _SEGMENTS_TYPE).alias("stretches"),
    )
    segments = materialize(
        doc_segments.select("owner", inline_outer("stretches")).filter(
            "anchor IS NOT NULL"
        )
    )
    return materialize(
        lookup_join(
            segments,
            segments.groupBy("anchor").count().filter("count > 1"),
            "anchor",
            "left_semi",
        )
    )


def _classify_segments(candidates: DataFrame) -> DataFrame:
    """Collect each ``owner``'s full duplicate segments (``repeated``) and possible partial ones (``doubtful``)."""
    variants = materialize(
        candidates.groupBy("anchor", "digest").agg(
            F.min("owner")["key"].alias("earliest")
        )
    )
    anchor_flags = variants.groupBy("anchor").agg((count("*") > 1).alias("is_varied"))
    flagged = lookup_join(
        candidates,
        lookup_join(variants, anchor_flags, "anchor", "inner"),
        ["anchor", "digest"],
        "inner",
    )
    is_duplicate = col("owner.key") != col("earliest")
    word_range = struct("first", "end")
    return (
        flagged.filter(is_duplicate | col("is_varied"))
        .groupBy("owner")
        .agg(
            collect_set(when(is_duplicate, word_range)).alias("repeated"),
            collect_set(when(~is_duplicate, word_range)).alias("doubtful"),
        )
    )


def _explode_windows(
    docs: DataFrame, unresolved: DataFrame, min_words: int
) -> DataFrame:
    """Return the ``owner``, ``digest`` and ``first`` word index of every window in the ``doubtful`` segments."""

    def hash_windows(text: str, segments: list[dict]) -> dict[str, np.ndarray]:
        starts, ends = np.array(
            sorted((segment["first"], segment["end"]) for segment in segments)
        ).T
        window_counts = ends - starts - min_words + 1
        window_starts = (
            np.repeat(starts, window_counts) + segment_positions(window_counts)
        ).astype(np.int32)
        return {
            "digest": _hash_ranges(
                _hash_words(text), window_starts, window_starts + min_words
            ),
            "first": window_starts,
        }

    @memory_releasing_arrow_udf(_WINDOWS_TYPE)
    def extract_windows(texts: pa.Array, segment_lists: pa.Array) -> pa.Array:
        return _to_struct_lists(
            [
                hash_windows(text.as_py(), segments.as_py())
                for text, segments in zip(texts, segment_lists)
            ]
        )

    keyed_docs = docs.select(
        document_key().alias("key"), sanitize_text().alias("text")
    ).withColumn("doc_id", col("key.id"))
    texts = filter_by_ids(keyed_docs, unresolved.selectExpr("owner.key.id AS doc_id"))
    texts_with_segments = lookup_join(
        texts, unresolved.select("owner.key", "owner", "doubtful"), "key", "inner"
    )
    doc_windows = materialize(
        texts_with_segments.select(
            "owner", extract_windows("text", "doubtful").alias("windows")
        )
    )
    return doc_windows.select("owner", inline("windows"))


def _merged(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. They must be sorted, and none may be nested inside another."""
    opening_ranges = F.filter(
        ranges, lambda x, i: coalesce(get(ranges, i - 1)["end"] < x["first"], lit(True))
    )
    closing_ranges = F.filter(
        ranges, lambda x, i: coalesce(x["end"] < get(ranges, i + 1)["first"], lit(True))
    )
    return zip_with(
        opening_ranges,
        closing_ranges,
        lambda first, last: first.withField("end", last["end"]),
    )


def _hash_words(text: str) -> np.ndarray:
    words = normalize_text("\n".join(text.split())).encode().splitlines()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _segment_by_anchor(hashes: np.ndarray, min_words: int) -> dict[str, np.ndarray]:
    """Group consecutive windows into segments by anchor.

    A window's anchor is its leftmost n-gram with the lowest hash, where n is about a third of the window length.
    """
    ngram_hashes = anchor_positions = np.empty(0, np.int64)
    if len(hashes) >= min_words:
        ngram_size = 1 + min_words // 3
        ngram_hashes = np.correlate(
            splitmix64(hashes), splitmix64(np.arange(1, ngram_size + 1)) | np.uint64(1)
        ).view(np.int64)
        windows = sliding_window_view(ngram_hashes, min_words - ngram_size + 1)
        chunks = (
            windows[i : i + _WINDOW_CHUNK_SIZE]
            for i in range(0, len(windows), _WINDOW_CHUNK_SIZE)
        )
        anchor_positions = np.concatenate(
            [chunk.argmin(axis=1) for chunk in chunks]
        ) + np.arange(len(windows))
    bounds = np.flatnonzero(np.diff(anchor_positions, prepend=-1, append=-1)).astype(
        np.int32
    )
    starts = bounds[:-1]
    ends = bounds[1:] + (min_words - 1)
    return {
        "anchor": ngram_hashes[anchor_positions[starts]],
        "digest": _hash_ranges(hashes, starts, ends),
        "first": starts,
        "end": ends,
    }


def _hash_ranges(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    ranges = map(
        memoryview(hashes).__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, ranges), np.uint64, len(starts)
    ).view(np.int64)


def _to_struct_lists(column_dicts: list[dict[str, np.ndarray]]) -> pa.ListArray:
    """Convert each dict of equal-length columns into one list of structs."""
    fields = {
        name: np.concatenate([columns[name] for columns in column_dicts])
        for name in column_dicts[0]
    }
    offsets = pa.array(
        lengths_to_offsets([len(columns["first"]) for columns in column_dicts]),
        pa.int32(),
    )
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())
