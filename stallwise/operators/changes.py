"""Updates and column defaults for immutable tables. Changes are returned as new DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwise.operators.frames import derive, summarize
from stallwise.schema import REQUEST_TIME, Field, Table


def update_where(table: DataFrame, condition: str, /, **assignments: str) -> DataFrame:
    """Update the rows where ``condition`` is true. All expressions are evaluated against the original values."""
    return derive(
        table,
        **{
            name: f"IF({condition}, {value}, {name})"
            for name, value in assignments.items()
        },
    )


def update_from_feed(
    table: DataFrame, feed: DataFrame, key: str, /, **assignments: str
) -> DataFrame:
    """Apply a change feed, taking the non-null value with the highest ``seq`` for each key and column.

    The feed is pre-aggregated before the shuffle, so even a hot key is reduced to a single row.
    """
    latest_exprs = {
        f"_new_{name}": f"max_by({value}, nvl2({value}, seq, NULL))"
        for name, value in assignments.items()
    }
    merged_exprs = (
        f"coalesce(_new_{name}, {name}) AS {name}" if name in assignments else name
        for name in table.columns
    )
    return table.join(summarize(feed, key, **latest_exprs), key, "left").selectExpr(
        *merged_exprs
    )


def fill_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Select exactly the table's columns, filling missing ones with their defaults. Explicit nulls are preserved."""
    defaults = get_missing_column_defaults(df, table)
    return df.selectExpr(
        *(
            f"{defaults[name]} AS {name}" if name in defaults else name
            for name in table.columns
        )
    )


def get_missing_column_defaults(df: DataFrame, table: Table) -> dict[str, str]:
    """Return the default SQL expression for each table column missing from ``df``."""
    existing_columns = set(df.columns)

    def build_default_expr(field: Field) -> str:
        has_usable_default = field.default is not None and (
            field.default != REQUEST_TIME or REQUEST_TIME in existing_columns
        )
        return (
            f"CAST({field.default if has_usable_default else 'NULL'} AS {field.type})"
        )

    return {
        field.name: build_default_expr(field)
        for field in table.fields
        if field.name not in existing_columns
    }
