"""Operators wrapped as pipeline stages: functions of (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory.

Every stage except ``pack`` preserves the columns of ``docs`` and keeps ``n_chars``, if present, in sync with the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from stallwise.llm import queries
from stallwise.llm.line_dedup import remove_duplicate_units
from stallwise.llm.secret_scan import redact_secrets
from stallwise.llm.simhash import drop_near_duplicates
from stallwise.llm.toxicity import tag_toxicity
from stallwise.session import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a tagger trained on the corpus labels.

    Null and empty texts are kept. Long texts are scored without truncation, and duplicate rows get the same result.
    """
    tagged = tag_toxicity(
        _nest_columns(docs), queries.train_toxicity_tagger(spark, sf_dir)
    )
    return tagged.filter(col("toxicity") < queries.TOXICITY_THRESHOLD).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    Null and blank texts form one group. Long texts are not truncated, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus, and drop documents that become blank as a result.

    Null and empty texts are kept, and long texts are not truncated. Duplicate rows count as one document and get the
    same edits.
    """
    deduped = remove_duplicate_units(_nest_columns(docs))
    return _unnest_columns(
        deduped.filter((col("n_removed_chars") == 0) | col("text").rlike(r"\S"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder. All rows are kept, including duplicates.

    Null text stays null, and long texts are scanned in full.
    """
    return _unnest_columns(redact_secrets(_nest_columns(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each piece a position in a training sequence.

    Null text is treated as empty, long texts are split into pieces, and every copy of a duplicate row is packed.
    """
    return queries.build_packing_plan(docs)


def run_stages(
    spark: SparkSession, sf_dir: str, stages: Iterable[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materialising each result in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that operator output columns cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _unnest_columns(nested: DataFrame) -> DataFrame:
    row = col("row").withField("text", col("text"))
    schema = nested.schema["row"].dataType
    if "n_chars" in schema.names:
        row = row.withField(
            "n_chars",
            coalesce(length("text"), "row.n_chars").cast(schema["n_chars"].dataType),
        )
    return nested.select(row.alias("row")).select("row.*")
