"""Skew-tolerant running aggregates per key.

A window partitioned by key sorts all of a key's rows in one task. A ``Timeline`` samples its rows,
splits every oversized key into slices of consecutive rows, and evaluates the window per slice. The
contribution of earlier slices is aggregated separately, one row per slice, and merged back in. Slice
boundaries only affect how the work is distributed, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    from_json,
    get,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

from stallwise.operators.frames import derive, summarize, union_all
from stallwise.session import is_plain_scan, materialize, slice_rows

# The slice id is 0 for a key that is not split. A split key has an odd id for its first slice, followed by
# increasing even ids. Non-zero ids are never shared between keys.
SLICE_COLUMN = "_slice"

# Beyond this limit, the slice size grows instead. This bounds the sample, the boundaries and the broadcast carry-overs.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a key's preceding rows, defined by three SQL templates."""

    value: str
    over_window: str
    over_slice: str
    merged: str


def total(value: str) -> RunningAggregate:
    """Build an aggregate for the sum of the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value,
        "sum({value})",
        "sum({value})",
        "coalesce({carried}, 0) + coalesce({local}, 0)",
    )


def last_non_null(value: str) -> RunningAggregate:
    """Build an aggregate for the last non-null value in the preceding rows."""
    slice_template = "max_by({value}, nvl2({value}, {place}, NULL))"
    return RunningAggregate(
        value, "last({value}, true)", slice_template, "coalesce({local}, {carried})"
    )


def earliest(value: str) -> RunningAggregate:
    """Build an aggregate for the first non-null value in the preceding rows."""
    slice_template = "min_by({value}, nvl2({value}, {place}, NULL))"
    return RunningAggregate(
        value, "first({value}, true)", slice_template, "coalesce({carried}, {local})"
    )


@dataclass(frozen=True)
class Timeline:
    """Rows in ascending ``order`` within ``keys``. Tied rows are in arbitrary order and always share a slice."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    row_count: int | None
    is_cut: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = ("seq",),
        longest: int | None = None,
    ) -> Timeline:
        """Materialize ``df`` if needed and split oversized keys into slices. Without keys, all rows form one group.

        ``longest`` is a known upper bound on the rows per key. If it fits in a slice, nothing is written or counted.
        """
        if longest is not None and longest <= slice_rows(df.sparkSession):
            return cls(_assign_single_slice(df), tuple(keys), tuple(order), None)
        materialized_df = df if is_plain_scan(df) else materialize(df)
        row_count = materialized_df.count()
        unsplit = cls(
            _assign_single_slice(materialized_df), tuple(keys), tuple(order), row_count
        )
        slice_size = max(slice_rows(df.sparkSession), math.ceil(row_count / MAX_SLICES))
        return unsplit._cut(slice_size) if row_count > slice_size else unsplit

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE_COLUMN)

    @property
    def window(self) -> str:
        """The SQL window specification, partitioned by key and slice."""
        return _window_spec_sql((*self.keys, SLICE_COLUMN), self.order)

    def derive(self, **columns: str) -> Timeline:
        return replace(self, sliced=derive(self.sliced, **columns))

    def scan(self, **aggregates: RunningAggregate) -> Timeline:
        """Add one column per aggregate, computed over the preceding rows of the same key."""
        carry_cols = {
            name: f"_carried_{name}" if self.is_cut else "NULL" for name in aggregates
        }
        merged_exprs = {
            name: agg.merged.format(
                carried=carry_cols[name],
                local=_preceding_aggregate_sql(agg, agg.value, self.window),
            )
            for name, agg in aggregates.items()
        }
        if not self.is_cut:
            return self.derive(**merged_exprs)
        joined_df = self.sliced.join(
            broadcast(self._carries(aggregates)), SLICE_COLUMN, "left"
        )
        return replace(
            self, sliced=derive(joined_df, **merged_exprs).drop(*carry_cols.values())
        )

    def _carries(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Return one row per slice of a split key, with each aggregate computed over the key's preceding slices."""
        sort_key = (
            self.order[0]
            if len(self.order) == 1
            else f"struct({', '.join(self.order)})"
        )
        per_slice_df = summarize(
            self.sliced.filter(f"{SLICE_COLUMN} > 0"),
            *self.keys,
            SLICE_COLUMN,
            **{
                name: agg.over_slice.format(value=agg.value, place=sort_key)
                for name, agg in aggregates.items()
            },
        )
        window = _window_spec_sql(self.keys, (SLICE_COLUMN,))
        return per_slice_df.selectExpr(
            SLICE_COLUMN,
            *(
                f"{_preceding_aggregate_sql(agg, name, window)} AS _carried_{name}"
                for name, agg in aggregates.items()
            ),
        )

    def _cut(self, slice_size: int) -> Timeline:
        """Split each key into slices of about ``slice_size`` rows, using boundaries from a bounded sample."""
        point_expr = f"struct(struct({', '.join(self.keys) or '0'}) AS key, struct({', '.join(self.order)}) AS place)"
        points_df = derive(self.sliced, _point=point_expr)
        stride = min(slice_size, SAMPLES_PER_SLICE)
        sample_df = (
            points_df.sample(stride / slice_size, seed=0)
            .select("_point")
            .limit(2 * stride * MAX_SLICES)
        )
        per_key_df = summarize(
            sample_df,
            "_point.key",
            cuts=f"filter(sort_array(collect_list(_point)), (cut, i) -> (i + 1) % {stride} = 0)",
        )
        sorted_boundaries_expr = "sort_array(flatten(collect_list(cuts)))"
        boundaries = per_key_df.selectExpr(
            f"transform({sorted_boundaries_expr}, cut -> to_json(cut))"
        ).first()[0]
        return (
            replace(self, sliced=_assign_slices(points_df, boundaries), is_cut=True)
            if boundaries
            else self
        )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    order: str = "seq",
    longest: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add to each probe row the aggregates over the events of its key that strictly precede it.

    Unlike a range join, this never builds probe-event pairs. Aggregates must only reference columns that
    ``probes`` does not have. ``longest`` is an upper bound on the combined probes and events per key, if known.
    """
    combined_df = union_all(
        [derive(probes, _is_event="false"), derive(events, _is_event="true")]
    )
    # An arbitrary final sort key allows a large group of ties to be split too.
    with_tiebreaker_df = derive(combined_df, _tie_break="monotonically_increasing_id()")
    scanned_df = (
        Timeline.of(
            with_tiebreaker_df, keys, (order, "_is_event", "_tie_break"), longest
        )
        .scan(**aggregates)
        .rows
    )
    return scanned_df.filter("NOT _is_event").selectExpr(*probes.columns, *aggregates)


def _assign_single_slice(df: DataFrame) -> DataFrame:
    """Assign all rows to slice 0. Unlike a literal, a generated slice id is not optimised out of the windows."""
    return derive(df, **{SLICE_COLUMN: "explode(array(0))"})


def _window_spec_sql(keys: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY {', '.join(order)}"


def _preceding_aggregate_sql(agg: RunningAggregate, value: str, window: str) -> str:
    return f"{agg.over_window.format(value=value)} OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _assign_slices(points_df: DataFrame, boundaries: list[str]) -> DataFrame:
    """Assign slice ids by binary searching ``boundaries`` for each ``_point`` and checking the adjacent ones for its key.

    The search is unrolled into one projection per step so that it compiles. Exploding the result from a
    single-element array stops the optimiser from inlining all the projections into a filter on the slice id.
    """
    array_type = ArrayType(points_df.schema["_point"].dataType)
    point = col("_point")
    num_below = col("_below")

    def to_array_column(json_values: list[str]) -> Column:
        return from_json(lit(f"[{','.join(json_values)}]"), array_type)

    df = derive(points_df, _below="0")
    for step in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
        pivot = get(to_array_column(boundaries[step - 1 :: 2 * step]), num_below)
        df = df.withColumn(
            "_below", 2 * num_below + when(pivot < point, 1).otherwise(0)
        )
    slice_id = (
        when(
            get(to_array_column(boundaries), num_below - 1)["key"] == point["key"],
            2 * num_below,
        )
        .when(
            get(to_array_column(boundaries), num_below)["key"] == point["key"],
            2 * num_below + 1,
        )
        .otherwise(0)
    )
    return df.withColumn(SLICE_COLUMN, explode(array(slice_id))).drop(
        "_point", "_below"
    )
