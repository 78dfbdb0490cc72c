"""Test the helpers shared across operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stallwise.llm import documents as document_helpers
from stallwise.llm.batches import slice_by_size, rebatch_by_text_size
from stallwise.llm.bundles import concat_bundles, pack_columns, scatter, unpack_columns
from stallwise.llm.documents import filter_by_ids, collect_training_sample
from stallwise.llm.secret_scan import redact_secrets
from tests.helpers import values
from tests.llm.corpora import documents, generate_text


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=20), max_size=4))
def test_pack_columns_round_trips(columns):
    assert [
        column.tolist()
        for column in unpack_columns(
            pack_columns(*(np.array(c, np.int64) for c in columns))
        )
    ] == columns


def test_scatter_groups_records_by_key_and_preserves_order():
    bundles = scatter(np.array([300, 2, 300, 2, 0]), np.arange(5))
    assert bundles["key"].to_pylist() == [0, 2, 300]
    assert concat_bundles(bundles)[0].tolist() == [4, 1, 3, 0, 2]
    assert len(scatter(np.array([], np.int64), np.array([]))) == 0


def test_slice_by_size_covers_input_and_splits_after_oversized_item():
    assert list(slice_by_size(np.array([4, 4, 50, 1, 1, 0]), 10)) == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 6),
    ]
    assert list(slice_by_size(np.array([], np.int64), 10)) == []


def test_rebatch_by_text_size_is_independent_of_input_batch_size():
    texts = ["x" * 100] * 300
    for batch_rows in (1, 300):
        blocks = list(
            rebatch_by_text_size(
                pa.table({"text": texts}).to_batches(batch_rows), 8_000
            )
        )
        assert sum(map(len, blocks)) == 300 and len(blocks) == 4


def test_training_sample_respects_limits_and_ignores_duplicates_and_partitioning(spark):
    rows = (
        [(n, generate_text(n)) for n in range(40)]
        + [(40, generate_text(0))] * 100
        + [(41, "y" * 50_000)]
    )
    labelled_df = documents(spark, rows).withColumn("label", col("doc_id"))
    training_sample = collect_training_sample(labelled_df, "label", 100, 40_000)
    assert sorted(training_sample["label"].to_pylist()) == list(range(1, 41))
    assert collect_training_sample(
        labelled_df.repartition(7), "label", 10, 10**6
    ) == collect_training_sample(labelled_df, "label", 10, 10**6)


def test_filter_by_ids_returns_same_rows_with_and_without_broadcast(spark, monkeypatch):
    docs_df = documents(spark, [(n, "a") for n in (1, 2, 2, 3, None)])
    ids_df = documents(spark, [(2, ""), (2, ""), (None, "")])
    for limit in (100, 1):
        monkeypatch.setattr(document_helpers, "MAX_BROADCAST_IDS", limit)
        assert values(filter_by_ids(docs_df, ids_df), "doc_id") == [2, 2]


def test_invalid_utf8_is_replaced_instead_of_failing(spark):
    # The 0xFF byte deliberately makes the text invalid UTF-8.
    malformed_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert values(redact_secrets(malformed_df), "text") == ["a�b"]
