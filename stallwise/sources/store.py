"""The shop's tables in one folder, together with a job's pending changes to them.

A store is a folder of read-only ``<table>.parquet`` source files. Jobs write to the store's managed tables, plain
partitioned Parquet at ``<folder>/<table>``. Inserted rows are stored there alongside the source file, and the first
update or delete copies the whole table there. From then on a change rewrites only the affected partitions.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from stallwise.functions.conditions import IS_SUCCESS, in_constants
from stallwise.functions.times import timestamp_literal, month_label, utc_date
from stallwise.operators.changes import fill_defaults, update_from_feed
from stallwise.operators.frames import derive, lookup_join, union_all
from stallwise.operators.ranking import with_new_ids
from stallwise.schema import (
    INSERTED_ORDERS_TABLE,
    REQUEST_LOG,
    STORED_TABLES,
    TABLES,
    get_request_columns,
)
from stallwise.session import (
    materialize,
    run_concurrently,
    scratch_space,
    enable_skew_join_optimization,
)
from stallwise.sources import catalog, files, receipts, staging
from stallwise.sources.tables import (
    LAYOUTS,
    PartitionedTable,
    Layout,
    choose_incremental_layout,
)

_WRITE_LOCKS: dict[str, threading.RLock] = {}


class SchemaMismatch(ValueError):
    """A table's files do not match its declared schema."""


class ConcurrentChange(RuntimeError):
    """Another job has modified the store since it was opened. None of this job's changes were saved; retry it."""


@dataclass(frozen=True)
class Store:
    """An immutable view of the saved tables plus pending changes. Every change returns a new store.

    The latest receipt, for run ``version``, records each table's source files (``inherited``), the ``layouts`` of the
    managed tables, the ``origin`` folder, the catalog ``database`` the store is registered in, the ``runs`` that must
    not be repeated, the ``last_ids`` of tables with deleted rows (so that ids are never reused), the run's own
    metadata (``note``), and its ``staged`` changes if they are not fully published.

    Pending changes are the ``replaced`` contents, the rows ``appended`` after them, and new layouts (``relaid``).
    ``touched`` identifies the saved rows a replacement can affect. ``ever_appended`` and ``shrunk`` track allocated
    and deleted ids.
    """

    spark: SparkSession
    folder: str
    version: int
    inherited: Mapping[str, list[str]]
    layouts: dict[str, Layout] = field(default_factory=dict)
    origin: str | None = None
    database: str | None = None
    runs: Sequence[str] = ()
    last_ids: Mapping[str, int] = field(default_factory=dict)
    note: Mapping[str, int] = field(default_factory=dict)
    staged: Mapping[str, Sequence] = field(default_factory=dict)
    replaced: dict[str, DataFrame] = field(default_factory=dict)
    appended: dict[str, DataFrame] = field(default_factory=dict)
    relaid: dict[str, Layout] = field(default_factory=dict)
    touched: dict[str, Sequence[DataFrame | None]] = field(default_factory=dict)
    ever_appended: dict[str, Sequence[DataFrame]] = field(default_factory=dict)
    shrunk: frozenset[str] = frozenset()

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Store:
        """Open the store in a folder. An already open store is returned unchanged."""
        if isinstance(source, Store):
            return source
        enable_skew_join_optimization(spark)
        folder = files.qualify_path(spark, str(source))
        if not (version := receipts.get_last_run_number(spark, folder)):
            return cls.of_files(spark, folder)
        receipt = receipts.read(spark, folder, version)
        layouts = {
            name: Layout(**layout) for name, layout in receipt.pop("layouts").items()
        }
        return cls(spark, folder, version, layouts=layouts, **receipt)

    @classmethod
    def of_files(cls, spark: SparkSession, folder: str) -> Store:
        """Open only the source files in a folder, ignoring anything that jobs have written there."""
        required = (*STORED_TABLES, REQUEST_LOG.name)
        optional = files.filter_existing(
            spark,
            folder,
            [f"{name}.parquet" for name in TABLES if name not in required],
        )
        names = (*required, *(name.removesuffix(".parquet") for name in optional))
        return cls(
            spark,
            folder,
            0,
            {name: [f"{folder}/{name}.parquet"] for name in names},
            origin=folder,
        )

    def __getitem__(self, name: str) -> DataFrame:
        df = self.replaced[name] if name in self.replaced else self._read(name)
        return df.unionByName(self.appended[name]) if name in self.appended else df

    def orders_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the orders from ``start`` (inclusive) to ``end`` (exclusive), pruning other months' partitions."""
        start_month, end_month = (
            month_label(utc_date(timestamp_literal(bound))) for bound in (start, end)
        )
        pruned = {
            "shop_order": self._read(
                "shop_order", months=f"BETWEEN {start_month} AND {end_month}"
            )
        }
        orders_df = replace(self, replaced=pruned | self.replaced)["shop_order"]
        return orders_df.filter(
            f"order_date >= {timestamp_literal(start)} AND order_date < {timestamp_literal(end)}"
        )

    def own(self, name: str) -> PartitionedTable:
        """Return one of the store's managed tables."""
        return PartitionedTable(
            self.spark, TABLES[name], self.layouts[name], f"{self.folder}/{name}"
        )

    def paths_of(self, name: str) -> list[str]:
        """Return the paths of a table's saved data. A table that only jobs write may have none."""
        return self._inherited(name) + (
            [self.own(name).path] if name in self.layouts else []
        )

    def has(self, name: str) -> bool:
        return self.is_changed(name) or bool(self.paths_of(name))

    def is_changed(self, name: str) -> bool:
        return name in self.replaced or name in self.appended

    def check_schema(self, name: str) -> None:
        """Raise SchemaMismatch unless the table's files have exactly its declared columns and types."""
        expected = {column.name: column.type for column in TABLES[name].fields}
        derived_columns = [
            "id_range",
            *(layout.folder for layout in LAYOUTS.values() if layout.month_of),
        ]
        for path in self.paths_of(name):
            input_files = (
                self.spark.read.schema(TABLES[name].ddl).parquet(path).inputFiles()
            )
            if (
                input_files
                and (
                    actual := dict(
                        self.spark.read.parquet(path).drop(*derived_columns).dtypes
                    )
                )
                != expected
            ):
                raise SchemaMismatch(
                    f"{path} has {actual}, but {name} is declared as {expected}"
                )

    def in_session(self, spark: SparkSession) -> Store:
        """Return the same saved store, bound to another Spark session."""
        return replace(self, spark=spark)

    def reading(self, name: str, *paths: str) -> Store:
        """Read a table, such as the request log, from other Parquet files or folders."""
        if name in self.layouts:
            return self.replace(
                name, self.spark.read.schema(TABLES[name].ddl).parquet(*paths)
            )
        qualified_paths = [files.qualify_path(self.spark, path) for path in paths]
        return replace(
            self.as_saved(name), inherited={**self.inherited, name: qualified_paths}
        )

    def as_saved(self, name: str) -> Store:
        """Discard the pending changes to a table."""
        return replace(
            self,
            replaced=_exclude_tables(self.replaced, name),
            appended=_exclude_tables(self.appended, name),
        )

    def keeping(self, *names: str) -> Store:
        """Keep only the named saved tables, so they can be saved elsewhere as a separate store."""
        inherited = {name: self._inherited(name) for name in names}
        return replace(
            self,
            inherited=inherited,
            layouts={n: self.layouts[n] for n in names if n in self.layouts},
        )

    def requests(self, *kinds: str) -> DataFrame:
        """Return one row per unprocessed request of these kinds, with the columns those kinds use."""
        log_df = self[REQUEST_LOG.name].filter(in_constants("kind", kinds))
        return self.unhandled(log_df.selectExpr(*get_request_columns(*kinds)))

    def unhandled(self, log_df: DataFrame) -> DataFrame:
        """Deduplicate request log rows and drop those that already have an outcome."""
        distinct_df = log_df.distinct()
        return (
            distinct_df.join(self["request_outcome"], "seq", "left_anti")
            if self.has("request_outcome")
            else distinct_df
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        only: DataFrame | None = None,
        loses_rows: bool = False,
    ) -> Store:
        """Replace a table's contents. Set ``loses_rows`` if rows are deleted, so that its highest id is recorded.

        To avoid diffing the whole table on save, pass as ``only`` a subset of its columns with the values of every
        row that may be updated or deleted. New rows must then be appended separately.
        """
        return replace(
            self,
            replaced=self.replaced | {name: df.selectExpr(*TABLES[name].columns)},
            appended=_exclude_tables(self.appended, name),
            touched=self.touched | {name: (*self.touched.get(name, ()), only)},
            shrunk=self.shrunk | {name} if loses_rows else self.shrunk,
        )

    def update(
        self, name: str, feed_df: DataFrame, key: str, /, **assignments: str
    ) -> Store:
        """Apply a change feed, taking the non-null value with the highest ``seq`` for each key and column."""
        return self.replace(
            name,
            update_from_feed(self[name], feed_df, key, **assignments),
            only=feed_df.select(key),
        )

    def append(self, name: str, df: DataFrame) -> Store:
        """Append rows to a table. Omitted columns take their defaults and extra ones are ignored."""
        new_df = fill_defaults(df, TABLES[name])
        pending_df = (
            union_all([self.appended[name], new_df])
            if name in self.appended
            else new_df
        )
        history = (*self.ever_appended.get(name, ()), new_df)
        return replace(
            self,
            appended=self.appended | {name: pending_df},
            ever_appended=self.ever_appended | {name: history},
        )

    def remove(self, name: str, keys_df: DataFrame, on: str) -> Store:
        """Delete the rows of a table whose ``on`` column matches a row in ``keys_df``."""
        return self.replace(
            name,
            lookup_join(self[name], keys_df, on, "left_anti"),
            only=keys_df.select(on),
            loses_rows=True,
        )

    def confined(
        self, names: Sequence[str], condition: str, step: Callable[[Store], Store]
    ) -> Store:
        """Run a ``step`` that reads and updates only those rows of the named tables that match ``condition``.

        The other rows are excluded from its joins. If all matching rows are pending appends, they remain appends
        afterwards, so that saving does not rewrite their table.
        """
        subsets = {name: self[name].filter(condition) for name in names}
        result = step(
            replace(
                self,
                replaced=self.replaced | subsets,
                appended=_exclude_tables(self.appended, *names),
            )
        )
        for name in names:
            step_df = result[name]
            unmatched_filter = f"({condition}) IS NOT TRUE"
            base_df = replace(self, appended={})[name]
            if step_df is not subsets[name] and not (
                name in self.appended and base_df.filter(condition).isEmpty()
            ):
                merged_df = union_all([self[name].filter(unmatched_filter), step_df])
                result = replace(result, replaced=result.replaced | {name: merged_df})
                continue
            result = result.as_saved(name)
            if name in self.replaced:
                result = replace(result, replaced=result.replaced | {name: base_df})
            if name in self.appended:
                added_df = self.appended[name]
                added_df = (
                    added_df
                    if step_df is subsets[name]
                    else union_all([added_df.filter(unmatched_filter), step_df])
                )
                result = replace(result, appended=result.appended | {name: added_df})
        return result

    def appended_since(self, baseline: Store, name: str) -> DataFrame:
        """Return the pending rows appended to a table since ``baseline``, with their values as originally appended."""
        appended_dfs = self.ever_appended.get(name, ())[
            len(baseline.ever_appended.get(name, ())) :
        ]
        return (
            union_all(appended_dfs) if appended_dfs else empty_table(self.spark, name)
        )

    def laid_out(self, name: str, layout: Layout) -> Store:
        """Mark a table to be rewritten in ``layout``, which later changes preserve."""
        return replace(
            self.replace(name, self[name]), relaid=self.relaid | {name: layout}
        )

    def last_id(self, name: str) -> Column:
        """Return the highest id the table has ever had, or 0 if none, as a scalar subquery."""
        return self._last_id(name).scalar()

    def with_new_ids(
        self, name: str, df: DataFrame, order: Sequence[str] = ("seq",)
    ) -> DataFrame:
        """Assign the table's next ids to the rows, sorted by ``order``."""
        return with_new_ids(df, TABLES[name].key, self.last_id(name), order)

    def record(self, decisions_df: DataFrame) -> Store:
        """Record each request's ``outcome`` so that it is never reprocessed, and store the rejected requests."""
        rejected_df = decisions_df.filter(f"NOT {IS_SUCCESS}").withColumnRenamed(
            "outcome", "reason"
        )
        return self.append("request_outcome", decisions_df).append(
            "rejected_request", rejected_df
        )

    def with_run(self, run_id: str) -> Store:
        """Record that a change not triggered by a request has been applied."""
        return replace(self, runs=(*self.runs, run_id))

    def save(
        self,
        target: str,
        borrow: bool = False,
        database: str | None = None,
        **metadata: int,
    ) -> Store:
        """Atomically commit all changes to the store at ``target``, and return that store.

        A ``target`` other than this store's folder is overwritten with this store's contents. It reads the same
        source files and gets copies of the managed tables, unless ``borrow`` allows it to reference them in place.
        """
        spark = self.spark
        target = files.qualify_path(self.spark, str(target))
        with sole_writer(spark, target) as target_store:
            self._require_current()
            run_number = target_store.version + 1
            staging_dir = f"{target}/_staging/{uuid.uuid4().hex}"
            try:
                with scratch_space(spark):
                    receipt = self._with_landed_orders(run_number)._stage(
                        target_store, staging_dir, borrow
                    )
                self._require_current()
            except Exception:
                files.remove_temp_dir(spark, staging_dir)
                raise
            try:
                receipts.write(
                    spark,
                    target,
                    run_number,
                    receipt
                    | {"database": database or target_store.database, "note": metadata},
                )
            except FileExistsError as error:
                raise ConcurrentChange(
                    f"Another job saved to {target} first"
                ) from error
            saved_store = Store.open(spark, target)._finished()
            files.remove_temp_dir(spark, staging_dir)
            return saved_store

    def _require_current(self) -> None:
        if (
            self.staged
            or receipts.get_last_run_number(self.spark, self.folder) != self.version
        ):
            raise ConcurrentChange(
                f"Another job was changing {self.folder} while this one read it"
            )

    def _with_landed_orders(self, run_number: int) -> Store:
        """Also add new orders to an append-only table, so that a running stream can consume them."""
        order_dfs = self.ever_appended.get("shop_order")
        return (
            self.append(
                INSERTED_ORDERS_TABLE,
                derive(union_all(order_dfs), run_no=f"{run_number}L"),
            )
            if order_dfs
            else self
        )

    def _stage(self, target_store: Store, staging_dir: str, borrow: bool) -> dict:
        """Stage the changes that make ``target_store`` match this store, and return the receipt for them."""
        in_place = target_store.folder == self.folder
        # Inserted orders carry run numbers specific to their store, so they are never copied.
        to_copy = (
            set()
            if in_place
            else {*target_store.layouts, *(() if borrow else self.layouts)}
            - {INSERTED_ORDERS_TABLE}
        )
        to_replace = {*self.replaced, *to_copy}
        get_paths = self._inherited if in_place else self.paths_of
        to_write = [
            name for name in TABLES if name in to_replace or name in self.appended
        ]
        tasks = [
            partial(
                self._stage_table,
                name,
                name in to_replace,
                target_store,
                f"{staging_dir}/{name}",
            )
            for name in to_write
        ]
        results = run_concurrently(
            self.spark, [*tasks, *(self._last_id(name).first for name in self.shrunk)]
        )
        layouts = target_store.layouts | {
            name: layout for name, (layout, _) in zip(to_write, results)
        }
        return {
            "inherited": {
                name: get_paths(name)
                for name in TABLES
                if name not in {*to_replace, INSERTED_ORDERS_TABLE}
            },
            "layouts": {name: asdict(layout) for name, layout in layouts.items()},
            "origin": self.origin,
            "runs": self.runs,
            "last_ids": {
                **self.last_ids,
                **{
                    name: row[0]
                    for name, row in zip(self.shrunk, results[len(tasks) :])
                },
            },
            "staged": {name: staged for name, (_, staged) in zip(to_write, results)},
        }

    def _stage_table(
        self, name: str, is_replaced: bool, target_store: Store, path: str
    ) -> tuple[Layout, staging.StagedChanges]:
        """Stage the whole table if ``is_replaced``, otherwise only its appended rows."""
        layout = (self.layouts | self.relaid).get(name) or choose_incremental_layout(
            self.spark, name, self.paths_of(name)
        )
        table = PartitionedTable(
            self.spark, TABLES[name], layout, f"{target_store.folder}/{name}"
        )
        df = table.placed(
            self[name] if is_replaced else self.appended[name],
            run=target_store.version + 1,
        )
        if name not in target_store.layouts and files.list_names(
            self.spark, table.path
        ):
            raise FileExistsError(
                f"{table.path} holds files that are not the store's; choose another target"
            )
        if name not in target_store.layouts or not is_replaced:
            return layout, staging.stage_additions(table, df, path)
        if (
            target_store.folder != self.folder
            or self._inherited(name)
            or name in self.relaid
        ):
            return layout, staging.stage_replacement(df, path)
        return layout, staging.stage_changes(table, df, self._touched_keys(name), path)

    def _touched_keys(self, name: str) -> DataFrame | None:
        """Return the keys of the rows that pending changes can affect, or None if any row may be affected."""
        if any(values_df is None for values_df in self.touched[name]):
            return None
        key, saved_df = TABLES[name].key, self._read(name)
        matched_dfs = (
            (
                values_df
                if key in values_df.columns
                else lookup_join(
                    saved_df, values_df.distinct(), values_df.columns, "left_semi"
                )
            )
            for values_df in self.touched[name]
        )
        keys_df = union_all(
            df.select(key) for df in (*matched_dfs, *self.ever_appended.get(name, ()))
        )
        return materialize(keys_df.distinct())

    def _finished(self) -> Store:
        """Publish the last run's staged changes and refresh the catalog."""
        if not self.staged:
            return self
        published_store = replace(self, staged={})

        def publish(name: str) -> None:
            staging.publish_staged_changes(
                published_store.own(name), staging.StagedChanges(*self.staged[name])
            )
            catalog.refresh(published_store, name)

        run_concurrently(self.spark, (partial(publish, name) for name in self.staged))
        receipts.mark_done(self.spark, self.folder, self.version)
        return published_store

    def _inherited(self, name: str) -> list[str]:
        return self.inherited.get(name, [])

    def _last_id(self, name: str) -> DataFrame:
        key = TABLES[name].key
        ids_df = union_all(
            df.selectExpr(key)
            for df in (self._read(name), *self.ever_appended.get(name, ()))
        )
        return ids_df.selectExpr(
            f"coalesce(greatest(max({key}), {self.last_ids.get(name, 'NULL')}), 0)"
        )

    def _read(self, name: str, months: str | None = None) -> DataFrame:
        table = TABLES[name]
        dfs = [
            self.spark.read.schema(table.ddl).parquet(path)
            for path in self._inherited(name)
        ]
        if name in self.layouts:
            dfs.append(
                self.own(name).read(months if self.layouts[name].month_of else None)
            )
        dfs = [
            df if df.columns == table.columns else df.selectExpr(*table.columns)
            for df in dfs
        ]
        return union_all(dfs) if dfs else empty_table(self.spark, name)


Source = str | Store


@contextmanager
def sole_writer(spark: SparkSession, folder: str) -> Iterator[Store]:
    """Yield the store in a folder under this application's write lock, after completing any interrupted run."""
    with _get_write_lock(spark, folder):
        yield Store.open(spark, folder)._finished()


@contextmanager
def steady(spark: SparkSession, source: Source) -> Iterator[Store]:
    """Yield a store for reads that must be mutually consistent, or must not overlap with a partition rewrite.

    This application's writers wait until the block exits. A write by another application raises ConcurrentChange.
    """
    with _get_write_lock(spark, source):
        store = Store.open(spark, source)
        yield store
        store._require_current()


def _get_write_lock(spark: SparkSession, source: Source) -> threading.RLock:
    """Return the lock that serializes access to a store across this application's jobs and streams."""
    folder = (
        source.folder
        if isinstance(source, Store)
        else files.qualify_path(spark, str(source))
    )
    return _WRITE_LOCKS.setdefault(folder, threading.RLock())


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return fill_defaults(spark.range(0).limit(0), TABLES[name])


def _exclude_tables(
    changes: Mapping[str, DataFrame], *names: str
) -> dict[str, DataFrame]:
    return {table: df for table, df in changes.items() if table not in names}
