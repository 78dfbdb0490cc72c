"""Test the corpus pipeline end to end on synthetic documents. The toxic terms and the credential are fake."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from stallwise.llm.queries import build_packing_plan, read_table
from stallwise.session import materialize
from tests.helpers import values
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text

CLEAN_DOCS = [(n, generate_text(n, 96)) for n in range(100, 200)]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 40)} grobnik {generate_text(n + 5000, 40)}")
    for n in range(200, 225)
]
ESSAY = generate_text(300, 3000)
PASSAGE = generate_text(301, 60)
SYNTHETIC_DOCS = [
    (300, ESSAY),
    (301, ESSAY),
    (302, f"{ESSAY} indeed"),
    (303, f"{PASSAGE}\n{generate_text(303, 240)}"),
    (304, f"{PASSAGE}\n{generate_text(304, 240)}"),
    (305, PASSAGE),
    (306, f"{generate_text(306)} password=madeup-0000-1111 end"),
]


def corpus(spark, output_dir, rows):
    docs_df = documents(spark, rows, ["toxicity", "removed", "row", "key"])
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    labels_df = docs_df.filter("doc_id BETWEEN 110 AND 220").selectExpr(
        "doc_id", "int(doc_id >= 200) AS toxic"
    )
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + TOXIC_DOCS + SYNTHETIC_DOCS + EDGE_CASE_ROWS,
    )


def test_each_stage_changes_only_expected_rows(spark, source):
    texts = dict(SYNTHETIC_DOCS)
    blank_rows = [
        row for row in EDGE_CASE_ROWS if not (row[1] or "").strip() and row[0] != 1
    ]
    expected_changes = [
        (TOXIC_DOCS, []),
        ([(301, ESSAY), (302, texts[302]), (6, generate_text(6)), *blank_rows], []),
        ([(304, texts[304]), (305, PASSAGE)], [(304, generate_text(304, 240))]),
        ([(306, texts[306])], [(306, f"{generate_text(306)} [SECRET] end")]),
    ]
    docs_df = read_table(spark, source, "documents")
    for (_, stage), (removed_rows, added_rows) in zip(
        corpus_pipeline.STAGES[:-1], expected_changes, strict=True
    ):
        result_df = materialize(stage(spark, docs_df, source))
        assert result_df.dtypes == docs_df.dtypes
        assert to_multiset(result_df, "doc_id", "text") == to_multiset(
            docs_df, "doc_id", "text"
        ) - Counter(removed_rows) + Counter(added_rows)
        assert result_df.filter(
            "NOT n_chars <=> length(text) OR toxicity <> 'extra' OR removed <> 'extra'"
        ).isEmpty()
        docs_df = result_df
    assert to_multiset(
        corpus_pipeline.run(spark, source).drop("sequence_id", "offset")
    ) == to_multiset(build_packing_plan(docs_df).drop("sequence_id", "offset"))


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert values(corpus_pipeline.run(spark, corpus(spark, tmp_path, []))) == []
