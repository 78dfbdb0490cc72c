"""Two-phase writes: stage the changes, then publish them.

A job's changes are computed from the same files they replace, and must apply atomically across tables, so they are
first staged next to the tables. Only partitions with updated or deleted rows are rewritten, using Spark's dynamic
partition overwrite; a partition with only inserts gets a new file. Publishing is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stallwise.functions.conditions import in_strings
from stallwise.operators.frames import derive, diff_rows, summarize, union_all
from stallwise.operators.skipping import IdSpans
from stallwise.session import materialize, run_concurrently
from stallwise.sources import files
from stallwise.sources.tables import PartitionedTable


class StagedChanges(NamedTuple):
    """Changes staged at ``path``: files to append, and new contents for some ``folders`` or the ``whole`` table."""

    path: str
    folders: Sequence[str] = ()
    whole: bool = False


def stage_additions(
    table: PartitionedTable, rows: DataFrame, path: str
) -> StagedChanges:
    replace(table, path=f"{path}/added").write(rows)
    return StagedChanges(path)


def stage_replacement(rows: DataFrame, path: str) -> StagedChanges:
    rows.write.parquet(f"{path}/rewritten")
    return StagedChanges(path, whole=True)


def stage_changes(
    table: PartitionedTable, rows: DataFrame, keys_df: DataFrame | None, path: str
) -> StagedChanges:
    """Stage the changes that make the table match ``rows``. If ``keys_df`` is given, only its keys are compared."""
    stored_df, key = table.read(), table.table.key

    def filter_by_keys(
        df: DataFrame, lookup_df: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return df.join(
            lookup_df.selectExpr(f"{key} AS _key"), expr(f"{key} <=> _key"), how
        )

    old_df, new_df = stored_df, rows
    if keys_df is not None:
        spans = IdSpans.of(keys_df, key)
        if not spans.count:
            return StagedChanges(path)
        old_df = filter_by_keys(spans.filter(stored_df), keys_df)
        new_df = filter_by_keys(spans.filter(rows), keys_df)
    diff_df = diff_rows(old_df.drop("_folder"), new_df.drop("_folder"))
    changes_df = materialize(
        filter_by_keys(
            union_all([derive(old_df, _lost="true"), derive(new_df, _lost="false")]),
            diff_df,
        )
    )
    rewrite_flags = dict(
        summarize(changes_df, "_folder", loses_rows="any(_lost)").collect()
    )
    partitions = sorted(
        partition for partition, needs_rewrite in rewrite_flags.items() if needs_rewrite
    )

    upserts_df = changes_df.filter("NOT _lost").drop("_lost")
    rewrite_filter = in_strings("_folder", partitions)
    writes = []
    if partitions:
        rewritten_df = union_all(
            [filter_by_keys(stored_df, changes_df, "left_anti"), upserts_df]
        ).filter(rewrite_filter)
        writes.append(partial(stage_replacement, rewritten_df, path))
    if len(partitions) < len(rewrite_flags):
        writes.append(
            partial(
                stage_additions, table, upserts_df.filter(f"NOT {rewrite_filter}"), path
            )
        )
    run_concurrently(table.spark, writes)
    return (
        StagedChanges(path, partitions)
        if table.layout.folder
        else StagedChanges(path, whole=bool(partitions))
    )


def publish_staged_changes(table: PartitionedTable, staged: StagedChanges) -> None:
    """Apply the staged changes to the table."""
    spark = table.spark
    if staged.whole or staged.folders:
        df = spark.read.schema(f"{table.table.ddl}, _folder string").parquet(
            f"{staged.path}/rewritten"
        )
        non_empty = (
            {row[0] for row in df.select("_folder").distinct().collect()}
            if staged.folders
            else set()
        )
        table.write(df, overwrite="static" if staged.whole else "dynamic")
        run_concurrently(
            spark,
            (
                partial(table.write_empty, partition)
                for partition in set(staged.folders) - non_empty
            ),
        )
    files.move_data_files(spark, f"{staged.path}/added", table.path)
