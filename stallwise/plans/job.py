"""Shared utilities for batch jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.conditions import IS_SUCCESS
from stallwise.session import materialize, new_work_dir
from stallwise.sources.store import Source, Store, sole_writer


class Applied(NamedTuple):
    """The updated, uncommitted store and a DataFrame describing what the step did."""

    store: Store
    details: DataFrame


def run_step(
    step: Callable[..., Applied],
    spark: SparkSession,
    source: Source,
    target: str | None,
    **step_kwargs: object,
) -> Applied:
    """Run a step on ``source`` and atomically commit the resulting store to ``target``.

    The source is modified only if it is also the target. Without a target, this is a dry run in a new work directory.
    """
    if target is None:
        updated_store, details_df = step(Store.open(spark, source), **step_kwargs)
        return Applied(
            updated_store.save(
                new_work_dir(spark, step.__name__.lstrip("_")), borrow=True
            ),
            details_df,
        )
    with sole_writer(spark, target) as target_store:
        store = Store.open(spark, source)
        if store.folder == target_store.folder:
            # The caller may have opened the store before an interrupted run was recovered.
            store = replace(store, staged={})
        updated_store, details_df = step(store, **step_kwargs)
        # Materialize first: the details may read partitions that the save overwrites.
        details_df = materialize(details_df) if target_store.layouts else details_df
        return Applied(updated_store.save(target), details_df)


def open_working_store(
    spark: SparkSession, source: Source, target: str | None, label: str
) -> Store:
    """Open the persisted store for a job that commits multiple times and resumes after a restart.

    If ``target`` has no store yet, initialize it from ``source``; otherwise take only the request log from ``source``.
    Without a target, this is a dry run in a new work directory.
    """
    with sole_writer(spark, target or new_work_dir(spark, label)) as store:
        source_store = Store.open(spark, source)
        if not store.version:
            return source_store.save(store.folder, borrow=target is None)
        if (log_paths := source_store.paths_of("request_log")) != store.paths_of(
            "request_log"
        ):
            return store.reading("request_log", *log_paths).save(store.folder)
        return store


def null_unless_successful(*columns: str, **expressions: str) -> list[str]:
    """Build SQL expressions for report columns that are null unless the request succeeded."""
    expressions_by_name = {name: name for name in columns} | expressions
    return [
        f"IF({IS_SUCCESS}, {expression}, NULL) AS {name}"
        for name, expression in expressions_by_name.items()
    ]
