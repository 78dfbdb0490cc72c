"""Test line and paragraph deduplication against hand-computed cases and a SQL reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from stallwise.llm.line_dedup import remove_duplicate_units
from stallwise.llm.plain_sql import LINE_DEDUP_SQL
from stallwise.llm.queries import read_table, remove_repeated_lines
from tests.helpers import records, values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    frozen,
    generate_text,
)

FOOTER = "Straße der fine footer lines"


def deduplicate_texts(spark, texts, **options):
    return values(
        remove_duplicate_units(documents(spark, enumerate(texts)), **options).orderBy(
            "doc_id"
        ),
        "text",
    )


def get_removed_offsets(row: dict) -> set[int]:
    return {
        offset
        for span in row["removed"]
        for offset in range(span["start"], span["end"])
    }


def find_repeated_offsets_brute_force(
    ranked_rows, window_size: int
) -> dict[int, set[int]]:
    """Return each document's character offsets covered by word windows that also occur in an earlier document."""
    first_doc_by_hash = {}
    repeated_offsets = {doc_id: set() for doc_id, _ in ranked_rows}
    for doc_id, text in ranked_rows:
        words = text.casefold().split()
        starts = [*(word.start() for word in re.finditer(r"\S+", text)), len(text)]
        for i in range(len(words) - window_size + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[i : i + window_size])), doc_id
                )
                != doc_id
            ):
                repeated_offsets[doc_id].update(
                    range(starts[i], starts[i + window_size])
                )
    return repeated_offsets


def test_keeps_first_occurrence_and_reports_original_offsets(spark):
    variant = " STRASSE  der ﬁne\tfooter lines\r"
    docs_df = documents(
        spark,
        [
            (2, f"🙂\n{variant}\nend"),
            (1, f"{FOOTER}\nmiddle\n{FOOTER}"),
            (None, FOOTER),
        ],
    )
    assert to_multiset(remove_duplicate_units(docs_df)) == Counter(
        [
            (1, f"{FOOTER}\nmiddle\n", ((36, 64),), 28),
            (2, "🙂\nend", ((2, 34),), 32),
            (None, "", ((0, 28),), 28),
        ]
    )


def test_deduplicates_short_lines_regardless_of_frequency(spark):
    unique_texts = [f"body {n}\n" for n in range(30)]
    texts = [
        f"Home\n{text}(c) Shop" if n % 3 == 0 else text
        for n, text in enumerate(unique_texts)
    ]
    assert deduplicate_texts(spark, [*texts, "a\nlast\nA"]) == [
        texts[0],
        *unique_texts[1:],
        "a\nlast\n",
    ]


def test_min_chars_removes_short_duplicates_only_within_longer_passages(spark):
    texts = [
        f"Yes.\n{FOOTER}\nNo.",
        "Yes.\nnew\nNo.",
        f"newer\nNo.\n\n{FOOTER}\n\nlast",
    ]
    assert deduplicate_texts(spark, texts) == [texts[0], "new\n", "newer\n\nlast"]
    assert deduplicate_texts(spark, texts, min_chars=20) == [
        *texts[:2],
        "newer\n\nlast",
    ]
    assert deduplicate_texts(spark, texts, min_chars=1)[1] == "new\n"


def test_paragraph_dedup_ignores_line_breaks(spark):
    texts = [
        f"{FOOTER}\nand more\n\nfirst",
        f"second\n \n\n{FOOTER} and\nmore\n\n{FOOTER}",
    ]
    assert deduplicate_texts(spark, texts, unit="paragraph") == [
        texts[0],
        f"second\n \n\n{FOOTER}",
    ]


def test_orders_by_rank_then_id_with_nulls_last(spark):
    assert deduplicate_texts(
        spark, [FOOTER] * 4, rank=expr("array(NULL, 5, 3, 3)[doc_id]")
    ) == ["", "", FOOTER, ""]


def test_document_with_two_ranks_is_not_its_own_duplicate(spark):
    text = generate_text(0)
    docs_df = spark.createDataFrame(
        [(1, text, 2), (2, text, 1), (2, text, 3)],
        "doc_id long, text string, place int",
    )
    assert to_multiset(
        remove_duplicate_units(docs_df, rank=col("place")), "doc_id", "text"
    ) == Counter([(1, ""), (2, text), (2, text)])


def test_deduplicates_frequent_passage_and_preserves_unique_text(spark):
    passage = generate_text(0, 60)
    unique_texts = [f"{generate_text(n, 24)} {n}\n" for n in range(1, 200)]
    assert deduplicate_texts(spark, [text + passage for text in unique_texts]) == [
        unique_texts[0] + passage,
        *unique_texts[1:],
    ]


def test_crc32_collisions_are_not_treated_as_duplicates(spark):
    texts = [
        f"{first_word} {' '.join(generate_text(0, 49).split())}"
        for first_word in ("plumless", "buckeroo")
    ]
    assert deduplicate_texts(spark, texts) == texts


def test_removes_inline_duplicates_of_at_least_fifty_words_at_word_boundaries(spark):
    words = generate_text(0, 130).split()
    contexts = [(f"own{n} start{n} ", f"end{n}\nlast{n}") for n in range(5)]
    passages = [
        words[:49],
        words,
        words[49:99],
        [word.upper() for word in words[3:]],
        words[81:],
    ]
    texts = [
        f"{prefix}{'  '.join(passage)} {suffix}"
        for (prefix, suffix), passage in zip(contexts, passages)
    ]
    assert deduplicate_texts(spark, texts[1:]) == [
        texts[1],
        "".join(contexts[2]),
        "".join(contexts[3]),
        texts[4],
    ]
    assert (
        deduplicate_texts(spark, texts[:2]) == texts[:2]
        and deduplicate_texts(spark, texts, min_words=None) == texts
    )


def test_removes_duplicate_passage_despite_earlier_partial_matches(spark):
    words = generate_text(0, 50).split()
    partial_matches = [
        " ".join(["early", *words[:40], *["filler"] * 40]),
        " ".join([*["padding"] * 40, *words[10:], "late"]),
    ]
    texts = [
        *partial_matches,
        f"one {' '.join(words)} two",
        f"three {' '.join(words)} four",
    ]
    assert deduplicate_texts(spark, texts) == [*texts[:3], "three four"]


@pytest.mark.parametrize("size", [1, 9, 50])
def test_window_dedup_matches_brute_force_on_overlapping_texts(spark, size):
    rng = random.Random(size)
    texts = [generate_text(0, 300).split(), ["again", "and"] * 80]
    for seed in range(1, 60):
        passages = [
            source[rng.randrange(len(source)) :][: rng.randint(5, 120)]
            for source in rng.choices(texts, k=4)
        ]
        texts.append(
            [
                word
                for passage in passages
                for word in (*passage, *generate_text(seed, rng.randrange(3)).split())
            ]
        )
    rows = list(enumerate(map(" ".join, texts)))
    deduped_df = remove_duplicate_units(
        documents(spark, rows), min_chars=10**6, min_words=size, rank=-col("doc_id")
    )
    assert {
        row["doc_id"]: get_removed_offsets(row) for row in records(deduped_df)
    } == find_repeated_offsets_brute_force(rows[::-1], size)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    deduped_df = remove_duplicate_units(
        documents(spark, EDGE_CASE_ROWS, ["key", "digest", "removed", "start"])
    )
    assert to_multiset(deduped_df) == Counter(
        (*row, "extra", "extra", "extra", (), 0) for row in EDGE_CASE_ROWS
    )
    assert values(remove_duplicate_units(documents(spark, []))) == []


def test_line_dedup_matches_sql_reference(spark, sample, sample_sql):
    expected = sample_sql(LINE_DEDUP_SQL)
    docs_df = read_table(spark, sample, "documents")
    assert to_multiset(
        remove_duplicate_units(docs_df.select("doc_id", "text"), min_words=None)
    ) == Counter(map(frozen, expected))
    assert any(row["removed"] for row in expected)


def test_remove_repeated_lines_matches_line_and_window_references(
    spark, sample, sample_rows, sample_sql
):
    line_offsets = {
        row["doc_id"]: get_removed_offsets(row) for row in sample_sql(LINE_DEDUP_SQL)
    }
    window_offsets = find_repeated_offsets_brute_force(sorted(sample_rows), 50)
    report = {
        row["doc_id"]: row for row in records(remove_repeated_lines(spark, sample))
    }
    for doc_id, text in sample_rows:
        removed = get_removed_offsets(report[doc_id])
        assert removed == line_offsets[doc_id] | window_offsets[doc_id]
        assert report[doc_id]["text"] == "".join(
            char for offset, char in enumerate(text) if offset not in removed
        )
    assert any(window_offsets[doc_id] - line_offsets[doc_id] for doc_id in report)
