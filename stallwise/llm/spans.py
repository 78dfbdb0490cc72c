"""Text span types shared by the scanners, and span redaction."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stallwise.llm.batches import map_texts

Span = tuple[str, int, int]

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def redact(
    docs: DataFrame,
    find_spans: Callable[[list[str]], Iterable[list[Span]]],
    placeholder: str,
) -> DataFrame:
    """Replace each span, or group of overlapping spans, in ``text`` with ``placeholder``. Null text stays null.

    ``find_spans`` takes a batch of texts and returns the spans for each one, sorted by start offset.
    """

    def redact_text(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def redact_batch(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        return pa.array(map(redact_text, texts, find_spans(texts)), pa.string())

    return docs.withColumn(
        "text", when(col("text").isNotNull(), map_texts(redact_batch, "string"))
    )
