"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import values

Row = tuple[int | None, str | None]

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa".split()
WORDS = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in ("", "n", "lo")
]
_WEIGHTS = [1 / (rank + 5) for rank in range(len(WORDS))]


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate text with twelve words per line, sampled from a Zipf-like distribution."""
    words = random.Random(seed).choices(WORDS, _WEIGHTS, k=num_words)
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


# Covers nulls, blank text, duplicate rows and IDs, int64 limits, unusual Unicode and whitespace, and very long texts.
EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "Two  WORDS"),
    (6, generate_text(6)),
    (6, generate_text(6)),
    (7, generate_text(7)),
    (7, generate_text(70)),
    (None, generate_text(8)),
    (None, None),
    (
        -(2**63),
        "Ünḯcode ΣΑΣ İß 🙂🙂 漢字 no break\x1c\x00 it's\r\n\n\n  <|endoftext|> 12345 ",
    ),
    (2**63 - 1, generate_text(9, 40_000)),
    (10, "z" * 20_000),
]


def documents(
    spark: SparkSession, rows: Iterable[Row], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Create a multi-partition documents DataFrame, adding constant ``extra_columns`` to test name collisions."""
    row_dicts = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    table = pa.Table.from_pylist(
        row_dicts, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: lit("extra") for name in extra_columns})
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter for order-independent comparison, converting arrays and structs to tuples."""
    return Counter(map(frozen, values(df, *columns)))


def frozen(value: object) -> object:
    if isinstance(value, dict):
        return frozen(list(value.values()))
    return tuple(map(frozen, value)) if isinstance(value, (list, tuple)) else value
