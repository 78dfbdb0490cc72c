"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

from __future__ import annotations

import struct
import sys
from collections import Counter
from hashlib import sha256
from itertools import batched

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stallwise.llm import bpe
from stallwise.llm.bpe import (
    SPLIT_PATTERN,
    decode_documents,
    encode_documents,
    merge_word,
)
from stallwise.llm.pretokens import PreTokenizer
from stallwise.llm.queries import BPE_RANKS_FILE, encode_and_decode
from stallwise.llm.vocabularies import read_ranks, tokenizer_path
from tests.helpers import values
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text


@pytest.fixture(scope="module")
def ranks(spark):
    return read_ranks(spark, tokenizer_path(BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def unsplit(ranks):
    return tiktoken.Encoding(
        "unsplit", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
    )


def reference_encode(rows, ranks) -> list[tuple]:
    encoding = tiktoken.Encoding(
        "split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = (
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )
    return [
        (doc_id, struct.pack(f"<{len(ids)}I", *ids), len(ids), text)
        for doc_id, ids, text in encoded
    ]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(word=st.text(min_size=1) | st.text("aeinst =0", min_size=1, max_size=200))
def test_merge_word_matches_tiktoken(ranks, unsplit, word):
    assert merge_word(word.encode(), ranks) == unsplit.encode_ordinary(word)


def test_pretokenizer_matches_tiktoken_on_all_non_ascii_code_points():
    """A probe character merges with the next byte only if both are in the same regex match, which exposes the splits."""
    byte_pairs = (bytes([probe, byte]) for probe in b"a1!" for byte in range(256))
    probe_ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *byte_pairs]
        )
    }
    encoding = tiktoken.Encoding(
        "probes", pat_str=SPLIT_PATTERN, mergeable_ranks=probe_ranks, special_tokens={}
    )
    chars = (
        chr(code_point)
        for code_point in range(0x80, sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [
        "".join(f"a{char}\n1{char}\n!{char}\n" for char in batch)
        for batch in batched(chars, 128)
    ]
    for text, words in zip(texts, PreTokenizer(SPLIT_PATTERN).split(pa.array(texts))):
        merged_ids = [
            probe_ranks[word.encode()[:2]]
            for word in words
            if len(word) > 1 and word[0] in "a1!"
        ]
        assert merged_ids == [
            token for token in encoding.encode_ordinary(text) if token >= 256
        ]


def test_shuffled_rows_per_block_are_bounded(spark, ranks, monkeypatch):
    rows_per_block = []
    encode_words = bpe._encode_words

    def spy_encode_words(words, ranks):
        rows_per_block.extend(values(words.groupBy("block").count(), "count"))
        return encode_words(words, ranks)

    monkeypatch.setattr(bpe, "_encode_words", spy_encode_words)
    rows = [(doc_id, f"{generate_text(doc_id)} a\u088f's") for doc_id in range(30)]
    encoded_df = encode_documents(
        documents(spark, rows), ranks, block_bytes=2_000, max_word_buckets=2
    )
    assert (
        to_multiset(decode_documents(encoded_df, ranks))
        == Counter(reference_encode(rows, ranks))
        and max(rows_per_block) <= 2
    )


@pytest.mark.parametrize("name", [BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_cases_match_tiktoken_and_round_trip_across_blocks(spark, name):
    ranks = read_ranks(spark, f"file://{tokenizer_path(name)}")
    rows = EDGE_CASE_ROWS + [(n, generate_text(n % 7)) for n in range(100, 140)]
    encoded_df = encode_documents(
        documents(spark, rows, ["ids", "block"]), ranks, block_bytes=2_000
    )
    assert to_multiset(decode_documents(encoded_df, ranks)) == Counter(
        reference_encode(rows, ranks)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, ""), (2, None)]], ids=["no_rows", "no_words"]
)
def test_handles_input_without_words(spark, ranks, rows):
    encoded_df = encode_documents(documents(spark, rows), ranks)
    assert to_multiset(decode_documents(encoded_df, ranks)) == Counter(
        reference_encode(rows, ranks)
    )


def test_null_or_unknown_ids_decode_to_null(spark, ranks):
    ids = [
        struct.pack("<2I", ranks[b"a"], ranks[b"\xff"]),
        struct.pack("<2I", 1, 10**9),
        None,
    ]
    decoded_df = decode_documents(
        spark.createDataFrame([(value,) for value in ids], "ids binary").coalesce(1),
        ranks,
    )
    assert values(decoded_df, "decoded") == [b"a\xff", None, None]


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every byte"):
        encode_documents(documents(spark, []), {b"a": 0})


def test_encode_and_decode_matches_hashed_reference_on_sample(
    spark, sample, sample_rows, ranks
):
    expected = Counter(
        (doc_id, count, sha256(ids).hexdigest(), sha256(text).hexdigest())
        for doc_id, ids, count, text in reference_encode(sample_rows, ranks)
    )
    assert to_multiset(encode_and_decode(spark, sample)) == expected
