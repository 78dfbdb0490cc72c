"""Write and compare Parquet snapshots of monitored values, persisted because the underlying tables keep changing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stallwise.operators.frames import derive, summarize, union_all
from stallwise.session import slice_rows
from stallwise.sources import files

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SLICES_PER_TASK = 20


def write_with_success_marker(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` and add a ``_SUCCESS`` marker, so ``has_success_marker`` can detect interrupted writes."""
    rows.write.option(_SUCCESS_MARKER_SETTING, "true").parquet(path, mode="overwrite")


def has_success_marker(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/_SUCCESS")


def get_or_create_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Return the snapshot at ``path``, writing ``rows`` there first if no complete snapshot exists."""
    if not has_success_marker(rows.sparkSession, path):
        write_with_success_marker(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def as_measures(rows: DataFrame) -> DataFrame:
    """Unpivot into ``measure`` (the column name), ``row_id`` (the first column) and a string ``value``."""
    key, *value_columns = rows.columns
    stack_args = ", ".join(f"'{name}', string({name})" for name in value_columns)
    unpivoted_df = rows.selectExpr(
        f"{key} AS row_id",
        f"stack({len(value_columns)}, {stack_args}) AS (measure, value)",
    )
    return unpivoted_df.select("measure", "row_id", "value")


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the keys whose ``value`` differs, with ``old_value`` and ``new_value`` (null where the row is absent)."""
    combined_df = union_all(
        [
            old_df.withColumnRenamed("value", "old"),
            new_df.withColumnRenamed("value", "new"),
        ]
    )
    compared_df = summarize(
        combined_df,
        *old_df.drop("value").columns,
        old_value="max(old)",
        new_value="max(new)",
    )
    return compared_df.filter("NOT old_value <=> new_value")


def diff_snapshots_by_stage(snapshots: Sequence[DataFrame]) -> DataFrame:
    """Diff consecutive saved snapshots like ``diff_snapshots``, prefixed with the ``stage_no`` of the later one.

    Snapshots compress so well that tasks sized by bytes would each sort many millions of rows. They are
    repartitioned by row count instead, before any sort, and each snapshot is shuffled only once.
    """
    spark = snapshots[0].sparkSession
    keys = snapshots[0].drop("value").columns
    stages = range(len(snapshots))
    df = union_all(derive(snapshots[stage], _stage=str(stage)) for stage in stages)
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(df.count() / (_SLICES_PER_TASK * slice_rows(spark))),
    )
    pivot_exprs = {
        f"_value_{stage}": f"max(IF(_stage = {stage}, value, NULL))" for stage in stages
    }
    stack_args = ", ".join(
        f"{stage}, _value_{stage - 1}, _value_{stage}" for stage in stages[1:]
    )
    compared_df = summarize(
        df.repartition(num_tasks, *keys), *keys, **pivot_exprs
    ).selectExpr(
        *keys, f"stack({stages[-1]}, {stack_args}) AS (stage_no, old_value, new_value)"
    )
    return compared_df.filter("NOT old_value <=> new_value").select(
        "stage_no", *keys, "old_value", "new_value"
    )
