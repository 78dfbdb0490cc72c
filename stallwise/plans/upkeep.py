"""Update partitioned tables in place and report how each change affected their partitions.

The report is derived from the data files, not from job output. Parquet files are immutable, so each is read once,
when it first appears, and a change is the diff between the rows of the removed files and those of the added files.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.conditions import in_strings
from stallwise.functions.times import DEFAULT_RUN_TIME
from stallwise.operators.frames import derive, summarize, union_all
from stallwise.plans.bulk import delete_matching
from stallwise.plans.dispatch import dispatch
from stallwise.plans.imports import insert_orders
from stallwise.plans.job import Applied, open_working_store
from stallwise.plans.statuses import change_statuses, settle_newest_payment
from stallwise.schema import TABLES
from stallwise.session import scratch_space
from stallwise.sources.layout import clustered
from stallwise.sources.readings import get_or_create_snapshot
from stallwise.sources.store import Source, Store, sole_writer
from stallwise.sources.tables import LAYOUTS

PARTITIONED_TABLES = ("shop_order", "payment", "shipment")

_PARTITION_CHANGE_KEY = ("change_no", "table_name", "folder_value")


def maintain_layout(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run order maintenance on tables partitioned by month and status, and report the partitions each step wrote.

    The store at ``target`` is initialized from ``source`` if it does not exist, and its orders, payments and shipments
    are partitioned if needed. The job then applies payments and deliveries, imports orders, dispatches pending
    shipments, settles the latest pending payment, and deletes orders with neither a payment nor a shipment. An
    interrupted run resumes where it stopped; a new run needs a new ``run_time``. See ``change_in_place`` for the result.
    """
    steps = (
        partial(change_statuses, kinds=("set_payment",)),
        partial(change_statuses, kinds=("set_shipment",)),
        insert_orders,
        partial(dispatch, run_time=run_time),
        partial(settle_newest_payment, run_time=run_time),
        partial(
            delete_matching,
            table="shop_order",
            where="true",
            without=("payment", "shipment"),
            run_time=run_time,
        ),
    )
    with sole_writer(
        spark, open_working_store(spark, source, target, "laid_out").folder
    ) as store:
        partition_specs = {
            name: layout.folder for name, layout in store.layouts.items()
        }
        if tables_to_partition := [
            name
            for name in PARTITIONED_TABLES
            if partition_specs.get(name) != LAYOUTS[name].folder
        ]:
            store = clustered(store, *tables_to_partition).save(store.folder)
        return change_in_place(store, steps, f"{run_time:%Y%m%dT%H%M%S%f%z}")


def change_in_place(
    store: Store,
    steps: Sequence[Callable[[Store], Applied]],
    label: str,
    tables: Sequence[str] = PARTITIONED_TABLES,
) -> DataFrame:
    """Commit the steps in order, each once per ``label``, and report the changes to the store-owned ``tables``.

    Return one row per step and partition that is non-empty before or after it: the resulting ``row_count``, the number
    of ids inserted (``rows_in``), removed (``rows_out``) or updated (``rows_updated``), and a ``files_changed`` flag.
    """
    file_listings = []
    row_snapshots = []
    previous_files = set()
    for step_number in range(len(steps) + 1):
        run_id = json.dumps(["change_in_place", label, step_number])
        if step_number and run_id not in store.runs:
            with scratch_space(store.spark):
                store = (
                    steps[step_number - 1](store)
                    .store.with_run(run_id)
                    .save(store.folder)
                )
        rows_df = _read_rows_by_file(store, tables)
        snapshot_dir = f"{store.folder}/_upkeep/{label}/{step_number}"
        file_row_counts_df = summarize(
            rows_df, "table_name", "folder_value", "file", rows="count(*)"
        )
        file_listings.append(
            get_or_create_snapshot(file_row_counts_df, f"{snapshot_dir}/files")
        )
        current_files = {row.file for row in file_listings[-1].select("file").collect()}
        new_file_rows_df = (
            rows_df.filter(in_strings("file", current_files - previous_files))
            if previous_files
            else rows_df
        )
        row_snapshots.append(
            get_or_create_snapshot(
                new_file_rows_df.select("file", "id", "digest"), f"{snapshot_dir}/rows"
            )
        )
        previous_files = current_files
    return _summarize_partition_changes(file_listings, union_all(row_snapshots))


def _read_rows_by_file(store: Store, tables: Sequence[str]) -> DataFrame:
    def read_row_hashes(name: str) -> DataFrame:
        owned_table = store.own(name)
        hash_args = ", ".join(
            f"{column} IS NULL, {column}" for column in TABLES[name].columns
        )
        return owned_table.read().selectExpr(
            f"'{name}' AS table_name",
            "_folder AS folder_value",
            "_metadata.file_path AS file",
            f"{owned_table.table.key} AS id",
            f"xxhash64({hash_args}) AS digest",
        )

    return union_all(map(read_row_hashes, tables))


def _summarize_partition_changes(
    file_listings: Sequence[DataFrame], row_hashes_df: DataFrame
) -> DataFrame:
    signed_listings_df = union_all(
        derive(listing_df, change_no=str(step_number), sign=str(sign))
        for step_number, listing_pair in enumerate(pairwise(file_listings), 1)
        for sign, listing_df in zip((-1, 1), listing_pair)
    )
    file_changes_df = summarize(
        signed_listings_df,
        *_PARTITION_CHANGE_KEY,
        "file",
        came="sum(sign)",
        rows="sum(IF(sign > 0, rows, 0))",
    )
    changed_file_rows_df = row_hashes_df.join(
        file_changes_df.filter("came <> 0"), "file"
    )
    change_flags = {
        "was": "any(came < 0)",
        "stays": "any(came > 0)",
        "differs": "min(digest) < max(digest)",
    }
    change_counts_df = summarize(
        summarize(changed_file_rows_df, *_PARTITION_CHANGE_KEY, "id", **change_flags),
        *_PARTITION_CHANGE_KEY,
        rows_in="count_if(NOT was)",
        rows_out="count_if(NOT stays)",
        rows_updated="count_if(was AND stays AND differs)",
    )
    partitions_df = summarize(
        file_changes_df,
        *_PARTITION_CHANGE_KEY,
        row_count="sum(rows)",
        files_changed="any(came <> 0)",
    )
    count_columns = ("row_count", "rows_in", "rows_out", "rows_updated")
    return (
        partitions_df.join(change_counts_df, list(_PARTITION_CHANGE_KEY), "left")
        .fillna(0)
        .select(*_PARTITION_CHANGE_KEY, *count_columns, "files_changed")
    )
