"""Register a store's tables in the Spark catalog and keep them pointing at the current files.

Views and SQL functions are stored as SQL text that references these table names, and Spark resolves the names on every
query. They are therefore defined once, and only the underlying tables are refreshed after a batch or streaming write.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterable
from typing import TYPE_CHECKING
from weakref import WeakSet

from pyspark.sql import SparkSession

if TYPE_CHECKING:
    from stallwise.sources.store import Store

# Maps (store directory, table) to the sessions in this application that have registered the table.
_READER_SESSIONS: defaultdict[tuple[str, str], WeakSet[SparkSession]] = defaultdict(
    WeakSet
)


def register_session_tables(store: Store, tables: Iterable[str]) -> dict[str, str]:
    """Register tables as temporary views in the store's session and return the view name for each table.

    The names do not collide with the user's or with those of another store. A table with unsaved changes gets a
    unique view name, which continues to show those changes.
    """
    view_names = {}
    for table in tables:
        view_names[table] = _make_session_table_name(
            uuid.uuid4().hex if store.is_changed(table) else store.folder, table
        )
        store[table].createOrReplaceTempView(view_names[table])
        _READER_SESSIONS[store.folder, table].add(store.spark)
    return view_names


def create_external_tables(store: Store, tables: Iterable[str]) -> dict[str, str]:
    """Create external tables, with comments, over the store's own directories and return their qualified names.

    The tables are created in the store's database. Dropping one does not delete its files.
    """
    spark = store.spark
    qualified_names = {table: f"`{store.database}`.{table}" for table in tables}
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{store.database}` LOCATION :path",
        {"path": f"{store.folder}/catalog"},
    )
    for table in qualified_names:
        _create_table(spark, store, table)
        _READER_SESSIONS[store.folder, table].add(spark)
    return qualified_names


def require_no_managed_tables(
    spark: SparkSession, database: str, tables: Iterable[str]
) -> None:
    """Raise ValueError if any of the tables exists and is not external.

    Replacing a managed table would delete its data, and an installation never creates one.
    """
    for qualified_name in (f"`{database}`.{table}" for table in tables):
        if (
            spark.catalog.tableExists(qualified_name)
            and spark.catalog.getTable(qualified_name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{qualified_name} exists and is not an external table; install into another database"
            )


def refresh(store: Store, table: str) -> None:
    """Refresh a table so that every session in this application reads its latest saved data."""
    view_name = _make_session_table_name(store.folder, table)
    qualified_name = f"`{store.database}`.{table}"
    sessions = {
        spark
        for spark in _READER_SESSIONS.get((store.folder, table), ())
        if spark._sc is store.spark._sc
    }
    for spark in sessions:
        if spark.catalog.tableExists(view_name):
            store.in_session(spark)[table].createOrReplaceTempView(view_name)
    if store.database and store.spark.catalog.tableExists(qualified_name):
        table_properties = dict(
            store.spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
        )
        if table_properties.get("store") != store.folder:
            return
        if table_properties["folders"] != _get_partition_column(store, table):
            _create_table(store.spark, store, table)
        elif table_properties["folders"]:
            store.spark.catalog.recoverPartitions(qualified_name)
        for spark in sessions | {store.spark}:
            spark.catalog.refreshTable(qualified_name)


def _create_table(spark: SparkSession, store: Store, table: str) -> None:
    storage = store.own(table)
    qualified_name = f"`{store.database}`.{table}"
    partition_column = _get_partition_column(store, table)
    layout_clause = (
        f"PARTITIONED BY ({partition_column})"
        if partition_column
        else "OPTIONS (recursiveFileLookup true)"
    )
    spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
    spark.sql(
        f"""CREATE TABLE {qualified_name} ({storage.ddl if partition_column else storage.table.ddl}) USING parquet {layout_clause}
            COMMENT :comment LOCATION :path TBLPROPERTIES (store = :store, folders = :folders)""",
        {
            "comment": storage.table.comment,
            "path": storage.path,
            "store": store.folder,
            "folders": partition_column,
        },
    )
    if partition_column:
        spark.catalog.recoverPartitions(qualified_name)


def _get_partition_column(store: Store, table: str) -> str:
    """Return the partition column to declare in the catalog, or an empty string if there is none.

    Partitioning is only declared when queries can filter on it; otherwise it would just add a column.
    """
    layout = store.layouts[table]
    return layout.folder if layout.serves_filters else ""


def _make_session_table_name(namespace: str, table: str) -> str:
    return f"_{table}_{hashlib.sha256(namespace.encode()).hexdigest()[:12]}"
