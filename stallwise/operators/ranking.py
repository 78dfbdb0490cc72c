"""Scalable row numbers, ranks, NTILE buckets and sequential ids. Each task sorts at most about one slice of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stallwise.operators.frames import derive
from stallwise.operators.timeline import Timeline, last_non_null, total


def add_row_number(
    df: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = (),
    max_rows_per_key: int | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number in ascending ``order`` within ``keys``.

    ``max_rows_per_key`` is an upper bound on the row number, if one is known.
    """
    return (
        Timeline.of(df, keys, order, max_rows_per_key)
        .scan(position=total("1"))
        .derive(position="position + 1")
        .rows
    )


def rank_rows(
    df: DataFrame, value_col: str, tiebreaker_col: str, tiles: int | None = None
) -> DataFrame:
    """Add ``rank`` by descending ``value_col`` and, if ``tiles`` is given, the NTILE bucket as ``tile``.

    Tied rows share the rank of the first of them, and ``tiebreaker_col`` orders them for bucketing.
    A large group of ties is split into slices like any other range of rows.
    """
    timeline = Timeline.of(
        derive(df, _negated=f"-{value_col}"), (), ("_negated", tiebreaker_col)
    )
    ranked = (
        timeline.scan(_ahead=total("1"), _previous=last_non_null(value_col))
        .derive(_opens_tie=f"IF(_previous <=> {value_col}, NULL, _ahead + 1)")
        .scan(_tie_opened=last_non_null("_opens_tie"))
    )
    tile_exprs = (
        [f"{_ntile_sql('_ahead', timeline.row_count, tiles)} AS tile"] if tiles else []
    )
    return ranked.rows.selectExpr(
        *df.columns, "coalesce(_opens_tie, _tie_opened) AS rank", *tile_exprs
    )


def with_new_ids(
    df: DataFrame, key: str, last_id: Column, order: Sequence[str]
) -> DataFrame:
    """Add ``key`` with consecutive ids after ``last_id``. The ids do not depend on how ``df`` is partitioned."""
    return (
        add_row_number(df, order)
        .withColumn(key, last_id + col("position"))
        .drop("position")
    )


def _ntile_sql(row_index: str, row_count: int, tiles: int) -> str:
    """Build the SQL for a 1-based NTILE bucket. Bucket sizes differ by at most one, with the larger buckets first."""
    size, remainder = divmod(row_count, tiles)
    in_larger_tile = f"{row_index} < {remainder * (size + 1)}"
    return f"int(1 + IF({in_larger_tile}, {row_index} DIV {size + 1}, ({row_index} - {remainder}) DIV {max(size, 1)}))"
