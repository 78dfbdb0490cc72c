"""Deduplicate lines or paragraphs across the corpus, keeping the first occurrence.

Only digests and offsets are grouped. The first occurrence is found with partial aggregation, so a very common line is
never collected in one task, and Spark can split skewed partitions in the join that marks the other occurrences.
Long duplicate passages that do not align with line breaks are found the same way using word windows; see ``passages``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    inline_outer,
    lag,
    lit,
    make_valid_utf8,
    struct,
)

from stallwise.llm.batches import memory_releasing_arrow_udf, map_texts
from stallwise.llm.documents import document_key, unique_column_name
from stallwise.llm.passages import (
    find_duplicate_ranges,
    word_ranges_to_offsets,
    normalize_text,
)
from stallwise.operators.frames import lookup_join, summarize
from stallwise.session import materialize, enable_skew_join_optimization

SEPARATORS = {"line": r"\n", "paragraph": r"\n(?:[^\S\n]*+\n)++"}

_DEDUP_RESULT_TYPE = (
    "struct<text: string, removed: array<struct<start: long, end: long>>>"
)
_DEDUP_RESULT_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_UNITS_TYPE = (
    "array<struct<digest: binary, start: long, end: long, chars: long, after: long>>"
)
_UNITS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "digest": pa.binary(),
            "start": pa.int64(),
            "end": pa.int64(),
            "chars": pa.int64(),
            "after": pa.int64(),
        }
    )
)


def remove_duplicate_units(
    docs: DataFrame,
    unit: str = "line",
    min_chars: int = 0,
    min_words: int | None = 50,
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate units (lines or paragraphs) from ``text``, returning every row with its removed ranges.

    Units are compared after NFKC normalisation, case folding and whitespace collapsing. The first occurrence is kept,
    ordered by ``rank`` (ascending), then ``doc_id`` (nulls last in both), then position. Adjacent duplicates form a
    passage, which is removed along with its trailing separator. Passages shorter than ``min_chars`` normalised
    characters are kept; by default there is no minimum. Blank units never count as duplicates.

    Unless ``min_words`` is None, any run of that many consecutive words that appears in an earlier document is also
    removed, regardless of unit boundaries. The result is equivalent to comparing all such windows.

    ``removed`` lists each passage's ``start`` and ``end`` offsets in the original text, and ``n_removed_chars`` is
    their total length. Null text stays null, and a text can become empty. Rows with the same id and text are treated
    as one document and get the same result; different texts with the same id are ordered by hash.
    """
    enable_skew_join_optimization(docs.sparkSession)
    rank_cols = (
        [] if rank is None else [rank.isNull().alias("unranked"), rank.alias("rank")]
    )
    owner = struct(*rank_cols, document_key().alias("key"))
    keyed_docs = docs.select(owner.alias("owner"), _split_units(unit).alias("units"))
    units = materialize(
        keyed_docs.select("owner", inline_outer("units")).filter("digest IS NOT NULL")
    )

    first_occurrences = summarize(
        units, "digest", earliest="min(struct(owner, start))", uses="count(*)"
    ).filter("uses > 1")
    is_duplicate = "owner.key <> earliest.owner.key OR start <> earliest.start"
    duplicates = lookup_join(units, first_occurrences, "digest", "inner").filter(
        is_duplicate
    )
    passages = _merge_duplicate_units(
        duplicates.select("owner.key", "start", "end", "chars", "after").distinct(),
        min_chars,
    )
    if min_words is None:
        matches_df = passages.withColumn("echoes", lit(None).cast("array<int>"))
    else:
        matches_df = passages.join(
            find_duplicate_ranges(docs, owner, min_words), "key", "full"
        )

    @memory_releasing_arrow_udf(_DEDUP_RESULT_TYPE)
    def remove_matches(texts: pa.Array, matches: pa.Array) -> pa.Array:
        rows = (
            _cut(text.as_py(), text_matches.as_py())
            for text, text_matches in zip(texts, matches)
        )
        return pa.array(rows, _DEDUP_RESULT_ARROW_TYPE, size=len(texts))

    base_df = docs.drop("removed", "n_removed_chars")
    key_col = unique_column_name(base_df, "key")
    temp_col = unique_column_name(base_df, "found")
    matches_df = matches_df.select(
        col("key").alias(key_col), struct("passages", "echoes").alias(temp_col)
    )
    joined_df = lookup_join(
        base_df.withColumn(key_col, document_key()), matches_df, key_col
    )
    # Mark the UDF nondeterministic so that a downstream filter on its result does not evaluate it a second time.
    remove_matches_udf = remove_matches.asNondeterministic()
    joined_df = joined_df.withColumn(
        temp_col,
        remove_matches_udf(make_valid_utf8(col("text").cast("string")), temp_col),
    )
    removed = col(temp_col)["removed"]
    n_removed_chars = aggregate(
        removed,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    output_cols = {
        "text": col(temp_col)["text"],
        "removed": removed,
        "n_removed_chars": n_removed_chars,
    }
    return joined_df.withColumns(output_cols).drop(key_col, temp_col)


def _cut(
    text: str | None, matches: dict | None
) -> tuple[str | None, list[tuple[int, int]]]:
    """Return the text with the matched ranges removed, and the offsets of those ranges with overlaps merged."""
    if matches is None:
        return text, []
    ranges = [
        (passage["start"], passage["end"]) for passage in matches["passages"] or ()
    ]
    ranges += (
        word_ranges_to_offsets(text, matches["echoes"]) if matches["echoes"] else ()
    )
    removed: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if removed and start <= removed[-1][1]:
            start, end = removed[-1][0], max(end, removed.pop()[1])
        removed.append((start, end))
    bounds = [0, *chain.from_iterable(removed), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        removed,
    )


def _split_units(unit: str) -> Column:
    if unit not in SEPARATORS:
        raise ValueError(f"unit must be one of {', '.join(SEPARATORS)}")
    separator = re.compile(SEPARATORS[unit])

    def iter_units(text: str) -> Iterator[tuple[bytes, int, int, int, int]]:
        """Yield each non-blank unit's digest, offsets and normalised length, and the end offset of the previous one."""
        start = prev_end = 0
        for end in [*(match.end() for match in separator.finditer(text)), len(text)]:
            if normalized := " ".join(normalize_text(text[start:end]).split()):
                yield xxhash.xxh3_128_digest(normalized.encode()), start, end, len(
                    normalized
                ), prev_end
                prev_end = end
            start = end

    return map_texts(
        lambda texts: pa.array(
            [list(iter_units(text)) for text in texts.to_pylist()], _UNITS_ARROW_TYPE
        ),
        _UNITS_TYPE,
    )


def _merge_duplicate_units(duplicates: DataFrame, min_chars: int) -> DataFrame:
    """Merge each document's consecutive duplicate units, ignoring blanks, into passages of at least ``min_chars``."""
    doc_window = Window.partitionBy("key").orderBy("start")
    is_passage_start = ~col("after").eqNullSafe(lag("end").over(doc_window))
    return (
        duplicates.withColumn("opens", is_passage_start.cast("int"))
        .withColumn("passage", F.sum("opens").over(doc_window))
        .groupBy("key", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("chars").alias("chars"),
        )
        .filter(col("chars") >= min_chars)
        .groupBy("key")
        .agg(collect_list(struct("start", "end")).alias("passages"))
    )
