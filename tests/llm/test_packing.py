"""Test sequence packing against direct tokenizer output, packing invariants and the lower bound on sequence count."""

from __future__ import annotations

import math
import random
import struct
import zlib
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from stallwise.llm import packing
from stallwise.llm.packing import (
    assemble_sequences,
    best_fit,
    tokenize_and_split,
    pack_pieces,
)
from stallwise.llm.queries import PACKING_TOKENIZER_FILE, pack_sequences
from stallwise.llm.vocabularies import tokenizer_path
from tests.expectations import group_rows
from tests.helpers import records, values
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents


def split_documents_reference(rows, path: str, capacity: int) -> list[tuple]:
    tokenizer, pieces = Tokenizer.from_file(path), []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    struct.pack(f"<{len(piece_tokens)}I", *piece_tokens),
                )
            )
    return pieces


def count_valid_sequences(packed_pieces: list[dict], capacity: int) -> int:
    sequences = group_rows(
        sorted(packed_pieces, key=lambda piece: piece["offset"]), "sequence_id"
    )
    for pieces in sequences.values():
        *starts, end = accumulate((piece["length"] for piece in pieces), initial=0)
        assert [piece["offset"] for piece in pieces] == starts and end <= capacity
    return len(sequences)


def create_pieces_df(spark, rows):
    pieces = [(doc_id, 0, length) for doc_id, length in rows]
    return spark.createDataFrame(pieces, "doc_id long, piece int, length long")


@pytest.mark.parametrize(
    ("name", "by_words"), [(PACKING_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_full_text_tokenization(
    spark, monkeypatch, name, by_words
):
    monkeypatch.setattr(packing, "_BLOCK_BYTES", 300)
    monkeypatch.setattr(packing, "_CACHED_BYTES", 1_000)
    pieces_df = tokenize_and_split(
        documents(spark, EDGE_CASE_ROWS, ["ids", "piece"]),
        tokenizer_path(name),
        64,
        by_words=by_words,
    )
    assert to_multiset(pieces_df) == Counter(
        split_documents_reference(EDGE_CASE_ROWS, tokenizer_path(name), 64)
    )


def test_splits_only_documents_exceeding_capacity(spark):
    docs_df = documents(spark, [(1, "a " * 7), (2, "a " * 8)])
    pieces_df = tokenize_and_split(
        docs_df, tokenizer_path(PACKING_TOKENIZER_FILE), capacity=8
    )
    assert sorted(values(pieces_df, "doc_id", "start", "length")) == [
        (1, 0, 8),
        (2, 0, 8),
        (2, 8, 1),
    ]


def test_best_fit_selects_fullest_bin_with_enough_space():
    bins, offsets, fills = best_fit([5, 7, 3, 4, 2, 1], 10)
    assert (bins.tolist(), offsets.tolist(), fills.tolist()) == (
        [0, 1, 1, 0, 2, 0],
        [0, 0, 7, 5, 0, 9],
        [10, 10, 2],
    )


def test_merging_underfilled_bins_compensates_for_small_groups(spark):
    rng = random.Random(3)
    rows = [
        (n, rng.choice([rng.randint(1, 12), rng.randint(1, 70)])) for n in range(600)
    ]
    packed_df = pack_pieces(
        create_pieces_df(spark, rows), 100, nearly_full=0.97, group_items=12
    )
    unmerged_df = pack_pieces(
        create_pieces_df(spark, rows), 100, nearly_full=0, group_items=12
    )

    lower_bound = math.ceil(sum(length for _, length in rows) / 100)
    assert to_multiset(packed_df, "doc_id", "length") == Counter(rows)
    assert (
        count_valid_sequences(records(packed_df), 100)
        <= 1.07 * lower_bound
        < count_valid_sequences(records(unmerged_df), 100)
    )
    assert to_multiset(
        pack_pieces(create_pieces_df(spark, rows[::-1]).repartition(5), 100, 0.97, 12)
    ) == to_multiset(packed_df)


@pytest.mark.parametrize(
    ("rows", "sequences"),
    [([], 0), ([(None, 30)] * 200, 67), ([(n, 51) for n in range(60)], 60)],
    ids=["none", "copies", "unmergeable"],
)
def test_packs_degenerate_inputs_without_losing_rows(spark, rows, sequences):
    pieces_df = create_pieces_df(spark, rows).selectExpr(
        "*", "1 AS offset", "2 AS fill", "3 AS group", "4 AS bin", "5 AS move"
    )
    packed_df = pack_pieces(pieces_df, 100, group_items=10)
    assert to_multiset(
        packed_df, "doc_id", "length", "fill", "group", "bin", "move"
    ) == Counter((*r, 2, 3, 4, 5) for r in rows)
    assert count_valid_sequences(records(packed_df), 100) == sequences


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(PythonException, match="between 1 and 100"):
        pack_pieces(create_pieces_df(spark, [(1, 101)]), 100)


def test_pieces_round_trip_through_assembled_sequences(spark):
    packed_df = pack_pieces(
        tokenize_and_split(
            documents(spark, EDGE_CASE_ROWS),
            tokenizer_path(PACKING_TOKENIZER_FILE),
            500,
        ),
        500,
        0.99,
        50,
    )
    sequences = {
        row["sequence_id"]: row for row in records(assemble_sequences(packed_df))
    }
    for piece in records(packed_df):
        sequence = sequences[piece["sequence_id"]]
        assert (
            sequence["ids"][4 * piece["offset"] :][: 4 * piece["length"]]
            == piece["ids"]
        )
        assert (piece["doc_id"], piece["offset"]) in zip(
            sequence["doc_ids"], sequence["offsets"]
        )
    assert (
        values(
            tokenize_and_split(
                documents(spark, []), tokenizer_path(PACKING_TOKENIZER_FILE)
            )
        )
        == []
    )


def test_packing_plan_covers_sample_with_near_optimal_sequence_count(
    spark, sample, sample_rows
):
    plan_df = pack_sequences(spark, sample)
    expected = split_documents_reference(
        sample_rows, tokenizer_path(PACKING_TOKENIZER_FILE), 2048
    )
    assert to_multiset(plan_df, *plan_df.columns[:5]) == Counter(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        count_valid_sequences(records(plan_df), 2048)
        <= 1.005 * sum(piece[3] for piece in expected) / 2048
    )
