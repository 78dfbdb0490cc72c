"""Reading only the row groups that can hold some ids.

A join passes its keys to a Parquet scan only for partition columns. So looking up ten orders reads them all, although
the files are sorted by id and state each row group's lowest and highest. A literal condition does reach the scan. One
range from the lowest id to the highest is lost to a single old order among recent ones, so the ids are covered by a
bounded number of *spans* that leave out their widest gaps.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from stallwise.operators.frames import summarize

MAX_SPANS = 64

# Ids are summed up in blocks of 2 ** bits, the smallest of which there are few enough to fetch.
_BLOCK_BITS = (12, 20, 28, 40, 56)
_MAX_BLOCKS = 4096


@dataclass(frozen=True)
class IdSpans:
    """Ascending, inclusive ``spans`` that cover the ``count`` values of an integer ``column``."""

    column: str
    count: int
    spans: Sequence[tuple[int, int]]
    has_null: bool

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> IdSpans:
        """Cover the ids of ``rows``, which are read again if they are many and scattered."""
        for bits in _BLOCK_BITS:
            ids = rows.selectExpr(
                f"bigint({column}) AS id",
                f"shiftright(bigint({column}), {bits}) AS block",
            )
            blocks = summarize(
                ids, "block", low="min(id)", high="max(id)", size="count(*)"
            )
            if len(found := blocks.take(_MAX_BLOCKS + 1)) <= _MAX_BLOCKS:
                break
        bounds = sorted((row.low, row.high) for row in found if row.block is not None)
        return cls(
            column,
            sum(row.size for row in found),
            _merge_ranges(bounds),
            len(bounds) < len(found),
        )

    def filter(self, rows: DataFrame) -> DataFrame:
        """The rows within the spans: all that have one of the ids, and maybe others."""
        name = self.column
        terms = [
            f"({name} >= {low}L AND {name} <= {high}L)" for low, high in self.spans
        ]
        return rows.filter(
            " OR ".join([*terms, f"{name} IS NULL" if self.has_null else "false"])
        )


def _merge_ranges(bounds: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join ascending ranges across all gaps but the widest. One narrower than a block would skip no row group."""
    gaps = {
        place: low - high
        for place, ((_, high), (low, _)) in enumerate(pairwise(bounds), 1)
    }
    wide = (place for place, gap in gaps.items() if gap > 1 << _BLOCK_BITS[0])
    cuts = sorted({0, *heapq.nlargest(MAX_SPANS - 1, wide, gaps.get), len(bounds)})
    return [(bounds[start][0], bounds[end - 1][1]) for start, end in pairwise(cuts)]
