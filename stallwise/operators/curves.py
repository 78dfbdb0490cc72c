"""Hilbert curve indexing over two columns. Rows with nearby indices are close in both columns."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from stallwise.operators.frames import derive

_HILBERT_BITS = 10

# State machine lookup tables, indexed by 4 * orientation + 2 * x bit + y bit. They give each quadrant's traversal order
# and the orientation of the curve within it.
_QUADRANT_ORDER = (0, 1, 3, 2, 0, 3, 1, 2, 2, 3, 1, 0, 2, 1, 3, 0)
_NEXT_ORIENTATION = (1, 0, 3, 0, 0, 2, 1, 1, 2, 1, 2, 3, 3, 3, 0, 2)


def add_hilbert_index(
    df: DataFrame, x_col: str, y_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with each row's Hilbert index over the quantile buckets of two numeric columns.

    Quantile bucketing weights both columns equally, regardless of their distributions. Nulls go in the lowest bucket.
    """
    num_buckets = 1 << _HILBERT_BITS
    quantiles = df.approxQuantile(
        [x_col, y_col],
        [i / num_buckets for i in range(1, num_buckets)],
        1 / num_buckets,
    )
    indexed_df = derive(df, _x="0", _y="0", _orientation="0", **{output_col: "0"})
    for step in (1 << bit for bit in reversed(range(_HILBERT_BITS))):
        # Each binary search step over the quantiles corresponds to one level of the curve.
        bucket_exprs = {
            bucket_col: f"2 * {bucket_col} + IF({column} > get({_double_array_sql(cut_points[step - 1 :: 2 * step])}, {bucket_col}), 1, 0)"
            for bucket_col, column, cut_points in zip(
                ("_x", "_y"), (x_col, y_col), quantiles
            )
        }
        lookup_index = "4 * _orientation + 2 * (_x % 2) + _y % 2"
        transition_exprs = {
            "_orientation": f"array{_NEXT_ORIENTATION}[{lookup_index}]",
            output_col: f"4 * {output_col} + array{_QUADRANT_ORDER}[{lookup_index}]",
        }
        indexed_df = derive(derive(indexed_df, **bucket_exprs), **transition_exprs)
    return indexed_df.drop("_x", "_y", "_orientation")


def _double_array_sql(values: list[float]) -> str:
    return f"from_json('{json.dumps(values)}', 'array<double>')"
