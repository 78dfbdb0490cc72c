"""Initialize a store from source files and expose stores to Spark SQL."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.conditions import in_constants
from stallwise.quality.audit import build_constraint_checks, write_failures
from stallwise.reports.metrics import SQL_FUNCTIONS
from stallwise.reports.overview import get_dataframe_shapes
from stallwise.reports.views import VIEWS
from stallwise.schema import LOG_TABLES, STORED_TABLES, TABLES
from stallwise.session import run_concurrently, new_work_dir
from stallwise.sources import catalog
from stallwise.sources.store import Source, Store, empty_table, sole_writer

log = logging.getLogger(__name__)

_INSTALLED_TABLES = (*STORED_TABLES, *LOG_TABLES)
_ATTACHED_TABLES = (
    *_INSTALLED_TABLES,
    "request_outcome",
    "rejected_request",
    "rejected_row",
    "loaded_file",
)
_PRICE_AUDIT_TABLE = "product_price_audit"


def install_store(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    database: str = "shop",
) -> DataFrame:
    """Copy the source files into a store at ``target`` and register its tables, views and functions.

    All are registered in ``database``, and the views and functions are also available unqualified in this session.
    They reflect all later batch and streaming writes to the store.

    Raises SchemaMismatch before writing anything if a file does not match its declared schema. Rows that violate a
    constraint are still loaded, but are logged and listed under ``target/breaches``. The two log tables start empty.
    An existing installation is overwritten, except for its price audit table. Returns the row and column counts of
    every table and view.
    """
    source_store = Store.open(spark, source)
    target = target or new_work_dir(spark, "store")
    catalog.require_no_managed_tables(spark, database, _INSTALLED_TABLES)
    run_concurrently(
        spark, (partial(source_store.check_schema, name) for name in STORED_TABLES)
    )
    violation_count = write_failures(
        spark, build_constraint_checks(source_store), f"{target}/breaches"
    ).count()
    if violation_count:
        log.warning(
            "%d rows break a declared constraint; their keys are in %s/breaches",
            violation_count,
            target,
        )

    with sole_writer(spark, target) as existing_store:
        store = replace(source_store, origin=None)
        for name in _INSTALLED_TABLES:
            store = store.replace(
                name,
                (
                    source_store[name]
                    if name in STORED_TABLES
                    else empty_table(spark, name)
                ),
            )
        store = store.replace(
            _PRICE_AUDIT_TABLE, existing_store[_PRICE_AUDIT_TABLE]
        ).save(target, database=database)

    sql_names = catalog.create_external_tables(store, _INSTALLED_TABLES)
    _define_views_and_functions(spark, sql_names, database)
    _define_views_and_functions(spark, sql_names)
    table_dfs = {
        table: spark.table(sql_name).selectExpr(*TABLES[table].columns)
        for table, sql_name in sql_names.items()
    }
    view_dfs = {view.name: view.rows(table_dfs, salted=True) for view in VIEWS}
    return get_dataframe_shapes(table_dfs | view_dfs, "object_name").selectExpr(
        "object_name",
        f"IF({in_constants('object_name', view_dfs)}, 'view', 'table') AS object_type",
        "column_count",
        "row_count",
    )


def attach(spark: SparkSession, source: Source) -> Store:
    """Register a store's tables, both views and the five SQL functions in this session.

    Only one call is needed, as they reflect every change saved by this application's batch and streaming jobs.
    """
    store = Store.open(spark, source)
    sql_names = catalog.register_session_tables(store, _ATTACHED_TABLES)
    for table, sql_name in sql_names.items():
        store.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {table} AS SELECT * FROM {sql_name}"
        )
    _define_views_and_functions(store.spark, sql_names)
    return store


def refresh_store_tables(spark: SparkSession, source: str) -> None:
    """Refresh the store's tables to pick up another application's writes. Views and functions are not redefined."""
    store = Store.open(spark, source)
    for table in _ATTACHED_TABLES:
        catalog.refresh(store, table)


def run_sql(spark: SparkSession, source: Source, statement: str) -> DataFrame:
    """Run an ad hoc Spark SQL query against the store's tables, views and functions."""
    attach(spark, source)
    return spark.sql(statement)


def _define_views_and_functions(
    spark: SparkSession, sql_names: Mapping[str, str], database: str | None = None
) -> None:
    for definition in (*VIEWS, *SQL_FUNCTIONS.values()):
        definition.define(spark, sql_names, database)
