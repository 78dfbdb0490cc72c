"""Test token alignment against a reference that runs both tokenizer libraries on full texts and groups token by token."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stallwise.llm.alignment import align_tokenizers, coalesce_intervals, group_spans
from stallwise.llm.queries import (
    ALIGNMENT_TOKENIZER_FILES,
    BPE_RANKS_FILE,
    PACKING_TOKENIZER_FILE,
    align_tokens,
)
from stallwise.llm.tokenizer_pair import TokenizerPair
from stallwise.llm.vocabularies import read_ranks, tokenizer_path
from tests.helpers import values
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text

WHITESPACE_CHARS = " " * 8 + "\n\t\r\x0b\x1c\x85\xa0 \u180e \u200b  \u3000\ufeff"
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aZ9.'-é漢🙂\x00\u0301\u088f",
    "'s",
    "the",
    "<s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def pair(spark):
    return TokenizerPair.read(spark, *map(tokenizer_path, ALIGNMENT_TOKENIZER_FILES))


@pytest.fixture(scope="module")
def align_whole_texts(spark):
    tokenizer_a = Tokenizer.from_file(tokenizer_path(ALIGNMENT_TOKENIZER_FILES[0]))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=tokenizer_path(ALIGNMENT_TOKENIZER_FILES[1])
    )
    a_bytes = {
        token_id: token
        for token, token_id in read_ranks(spark, tokenizer_path(BPE_RANKS_FILE)).items()
    }
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(
            map(tokenizer_b.id_to_piece, range(tokenizer_b.get_piece_size()))
        )
    ]

    def group_tokens(text):
        if not text:
            return []
        ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text)
        token_bytes = [
            [vocab[token_id] for token_id in side]
            for vocab, side in zip((a_bytes, b_bytes), ids)
        ]
        if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
            return []
        offset_maps = [
            {end: n for n, end in enumerate(accumulate(map(len, side), initial=0))}
            for side in token_bytes
        ]
        spans = pairwise(sorted(offset_maps[0].keys() & offset_maps[1].keys()))
        return [
            [
                side[index_at[start] : index_at[end]]
                for side, index_at in zip(ids, offset_maps)
            ]
            for start, end in spans
        ]

    def align(rows):
        groups = [group_tokens(text) for _, text in rows]
        links = [Counter() for _ in rows]
        for doc_groups, doc_links in zip(groups, links):
            for group in doc_groups:
                for (a_id, a_count), (b_id, b_count) in product(
                    *(Counter(side).items() for side in group)
                ):
                    doc_links[a_id, b_id] += a_count * b_count
        doc_freq = Counter(link for doc_links in links for link in doc_links)
        max_doc_freq = defaultdict(int)
        for (a_id, _), count in doc_freq.items():
            max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
        doc_stats = Counter(
            (
                doc_id,
                *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
                len(doc_groups),
                doc_links.total(),
                sum(
                    count
                    for link, count in doc_links.items()
                    if doc_freq[link] == max_doc_freq[link[0]]
                ),
                sum(count * doc_freq[link] for link, count in doc_links.items()),
                ";".join(
                    "|".join(",".join(map(str, side)) for side in group)
                    for group in doc_groups
                ),
            )
            for (doc_id, _), doc_groups, doc_links in zip(rows, groups, links)
        )
        return doc_stats, Counter(
            (*link, count, count == max_doc_freq[link[0]])
            for link, count in doc_freq.items()
        )

    return align


def test_coalesce_intervals_splits_at_shared_boundaries():
    groups = coalesce_intervals(np.array([2, 2, 1, 3, 1]), np.array([1, 2, 2, 3, 1]))
    assert (groups.a_sizes.tolist(), groups.b_sizes.tolist()) == ([3, 1, 1], [3, 1, 1])


@pytest.mark.parametrize("block_bytes", [3_000, 1 << 20])
def test_alignment_matches_reference_on_edge_cases_and_whitespace(
    spark, pair, align_whole_texts, block_bytes
):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))))
        for doc_id in range(100, 1500)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (20, f"unseenword {generate_text(1)} mark▁inside"),
        (21, "▁"),
        (22, "a ▁ b"),
        (23, " "),
    ]
    aligned = align_tokenizers(
        documents(spark, rows, ["block", "groups", "pair"]), pair, block_bytes
    )
    assert (
        to_multiset(aligned.documents),
        to_multiset(aligned.links),
    ) == align_whole_texts(rows)


def test_handles_huge_group_from_misaligned_token_boundaries(
    spark, pair, align_whole_texts
):
    rows = list(
        enumerate(
            f"{prefix}{unit * 60_000}"
            for prefix in ("", "x")
            for unit in ("z", "er", "rn")
        )
    )
    expected, _ = align_whole_texts(rows)
    assert max(row[4] for row in expected) > 10**8
    assert (
        to_multiset(align_tokenizers(documents(spark, rows), pair).documents)
        == expected
    )


def test_input_without_rows_or_tokens_produces_no_links(spark, pair):
    assert list(map(values, align_tokenizers(documents(spark, []), pair))) == [[], []]
    aligned = align_tokenizers(documents(spark, [(1, None), (2, ""), (3, "a ▁")]), pair)
    assert sorted(values(aligned.documents)) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2, 3)
    ]
    assert values(aligned.links) == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair.read(
            spark,
            tokenizer_path(PACKING_TOKENIZER_FILE),
            tokenizer_path(ALIGNMENT_TOKENIZER_FILES[1]),
        )


def test_align_tokens_matches_hashed_reference_on_sample(
    spark, sample, sample_rows, align_whole_texts
):
    doc_stats, _ = align_whole_texts(sample_rows)
    expected = (
        (*stats, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *stats, groups in doc_stats
    )
    assert to_multiset(align_tokens(spark, sample)) == Counter(expected)


def test_spans_decode_to_source_bytes_and_cover_text(spark, pair):
    texts = {
        1: generate_text(1, 5_000),
        2: "naïve 漢字 🙂\n\tend",
        None: "no id",
        3: "",
        4: None,
    }
    aligned_df = align_tokenizers(
        documents(spark, [*texts.items(), (2, texts[2])]), pair
    ).documents
    spans = group_spans(aligned_df.selectExpr("*", "'extra' AS start"), pair).collect()
    span_counts = defaultdict(Counter)
    for span in spans:
        expected_bytes = f" {texts[span.doc_id]}".encode()[span.start : span.end]
        for vocab, ids in ((pair.a_bytes, span.a_ids), (pair.b_bytes, span.b_ids)):
            assert (
                b"".join(vocab[token_id].as_py() for token_id in ids) == expected_bytes
            )
        span_counts[span.doc_id][span.place, expected_bytes] += 1
    assert {doc_id: set(counts.values()) for doc_id, counts in span_counts.items()} == {
        1: {1},
        2: {2},
        None: {1},
    }
    for doc_id, counts in span_counts.items():
        assert (
            b"".join(span_bytes for _, span_bytes in sorted(counts))
            == f" {texts[doc_id]}".encode()
        )
    assert values(group_spans(aligned_df.limit(0), pair)) == []
