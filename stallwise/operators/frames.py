"""DataFrame helpers for named SQL expressions, unions and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. Every expression is evaluated against the input columns."""
    aliased_exprs = {
        name: f"{expression} AS {name}" for name, expression in columns.items()
    }
    if aliased_exprs.keys().isdisjoint(rows.columns):
        return rows.selectExpr("*", *aliased_exprs.values())
    return rows.selectExpr(
        *({name: name for name in rows.columns} | aliased_exprs).values()
    )


def summarize(rows: DataFrame, /, *keys: str, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute one column per aggregate expression. Without keys, return a single row."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{expression} AS {name}") for name, expression in aggregates.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_by_values(rows: DataFrame, /, **filters: object) -> DataFrame:
    """Filter to the rows with the given column values. Filters set to None are ignored."""
    for name, value in filters.items():
        if value is not None:
            rows = rows.filter(col(name) == value)
    return rows


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a DataFrame that was already aggregated or joined on the same key.

    Adaptive query execution splits a skewed join key only when both sides come directly from a shuffle.
    ``lookup_df`` is already partitioned by the key and would not be shuffled, so all rows of a hot key would
    go to one task. Rebalancing it enables skew handling, and is cheap because it has one row per key.
    """
    return rows.join(
        lookup_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def shuffled_join(
    rows: DataFrame, other_df: DataFrame, on: str | Column, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, for inputs that may be far larger than Spark estimates and unsafe to broadcast."""
    return rows.join(other_df.hint("merge"), on, how)


def shuffled_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup_join`` as a sort-merge join, so that neither side is broadcast."""
    return lookup_join(rows, lookup_df.hint("merge"), on, how)


def flag_existing_keys(
    rows: DataFrame, table: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true if the row's ``key`` exists in ``table``, where it is the primary key."""
    return rows.join(table.selectExpr(key, f"true AS {flag_col}"), key, "left").fillna(
        {flag_col: False}
    )


def flag_matched_rows(
    rows: DataFrame, other_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true if the row has a match in ``other_df``, which may have duplicate keys."""
    distinct_keys = other_df.selectExpr(*on, f"true AS {flag_col}").distinct()
    return lookup_join(rows, distinct_keys, on).fillna({flag_col: False})


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between two DataFrames with the same columns."""
    signed_df = union_all([derive(left, _sign="1"), derive(right, _sign="-1")])
    return (
        summarize(signed_df, *left.columns, _surplus="sum(_sign)")
        .filter("_surplus <> 0")
        .drop("_surplus")
    )
