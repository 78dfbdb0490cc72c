"""Audit stored tables against their declared constraints and the business rules that bulk loads bypass."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.conditions import any_of, violates_constraints
from stallwise.functions.money import totals_mismatch
from stallwise.operators.frames import derive, lookup_join, summarize, union_all
from stallwise.reports.measures import order_totals
from stallwise.schema import STORED_TABLES, TABLES
from stallwise.session import materialize, run_concurrently, new_work_dir
from stallwise.sources.store import Source, Store


def verify_store(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Run every check, write the keys of failing rows under ``target``, and return violation counts per check.

    Raises SchemaMismatch if a table does not have its declared columns and types. No table is modified.
    """
    store = Store.open(spark, source)
    run_concurrently(
        spark, (partial(store.check_schema, name) for name in STORED_TABLES)
    )
    checks = {**build_constraint_checks(store), **build_business_checks(store)}
    failures_df = write_failures(spark, checks, target or new_work_dir(spark, "audit"))

    def count_checked_rows(table: str) -> DataFrame:
        check_names_sql = ", ".join(
            repr(check_name)
            for check_name in checks
            if _get_check_table(check_name) == table
        )
        row_count_df = store[table].selectExpr("count(*) AS rows_checked")
        return row_count_df.selectExpr(
            f"explode(array({check_names_sql})) AS check_name", "rows_checked"
        )

    return (
        union_all(count_checked_rows(table) for table in STORED_TABLES)
        .join(
            summarize(failures_df, "check_name", violations="count(*)"),
            "check_name",
            "left",
        )
        .fillna({"violations": 0})
    )


def build_constraint_checks(store: Store) -> dict[str, DataFrame]:
    """Return the rows of each stored table that violate a declared constraint, keyed by check name."""
    violation_dfs = run_concurrently(
        store.spark,
        (partial(constraint_breaches, store, name) for name in STORED_TABLES),
    )
    return {f"{name}.constraints": df for name, df in zip(STORED_TABLES, violation_dfs)}


def constraint_breaches(store: Store, name: str) -> DataFrame:
    """Return the rows of a table that violate any declared constraint, including every row with a duplicate key.

    Duplicate keys and orphaned foreign keys are first computed as sets of distinct values. For a valid table
    those sets are empty, so the full rows do not need to be shuffled.
    """
    table, table_df = TABLES[name], store[name]
    invalid_key_dfs = [
        summarize(table_df, *columns, copies="count(*)")
        .filter("copies > 1")
        .drop("copies")
        for columns in ((table.key,), *table.unique)
    ] + [
        table_df.select(foreign_key.name)
        .distinct()
        .join(store[foreign_key.parent], foreign_key.name, "left_anti")
        for foreign_key in table.foreign_keys
    ]
    flagged_df = derive(
        table_df,
        _broken=any_of(
            violates_constraints(field, field.name) for field in table.fields
        ),
    )
    for keys_df in map(materialize, invalid_key_dfs):
        if not keys_df.isEmpty():
            joined_df = flagged_df.join(
                derive(keys_df, _listed="true"), keys_df.columns, "left"
            )
            flagged_df = derive(
                joined_df, _broken="_broken OR _listed IS NOT NULL"
            ).drop("_listed")
    return flagged_df.filter("_broken").select(*table.columns)


def build_business_checks(store: Store) -> dict[str, DataFrame]:
    """Return the rows that violate each business rule, keyed by check name."""
    orders_df = store["shop_order"]
    orders_with_totals_df = orders_df.join(order_totals(store), "order_id", "left")
    line_counts_df = summarize(
        store["cart_item"],
        "cart_id",
        "product_id",
        lines="count(*)",
        first_id="min(cart_item_id)",
    )
    duplicate_items_df = lookup_join(
        store["cart_item"],
        line_counts_df.filter("lines > 1"),
        ["cart_id", "product_id"],
        "inner",
    )
    completed_df = store["payment"].filter("payment_status = 'completed'")
    delivered_df = store["shipment"].filter("shipment_status = 'delivered'")
    return {
        "shop_order.total": orders_with_totals_df.filter(
            totals_mismatch("total_amount", "coalesce(order_total, 0)")
        ),
        "cart_item.repeat": duplicate_items_df.filter("cart_item_id > first_id"),
        "payment.unconfirmed": completed_df.join(
            orders_df.filter("order_status = 'pending'"), "order_id", "left_semi"
        ),
        "shipment.order_open": delivered_df.join(
            orders_df.filter("order_status <> 'delivered'"), "order_id", "left_semi"
        ),
        "shipment.undated": delivered_df.filter("delivery_date IS NULL"),
    }


def write_failures(
    spark: SparkSession, checks: Mapping[str, DataFrame], target: str
) -> DataFrame:
    """Write the keys of failing rows to one partition per check, then read back ``check_name`` and ``row_key``."""
    partition_paths = {
        check_name: f"{target}/check_name={check_name}" for check_name in checks
    }

    def write_partition(check_name: str) -> None:
        keys_df = checks[check_name].selectExpr(
            f"{TABLES[_get_check_table(check_name)].key} AS row_key"
        )
        keys_df.write.parquet(partition_paths[check_name], mode="overwrite")

    run_concurrently(
        spark, (partial(write_partition, check_name) for check_name in checks)
    )
    return (
        spark.read.schema("row_key bigint, check_name string")
        .option("basePath", target)
        .parquet(*partition_paths.values())
    )


def _get_check_table(check_name: str) -> str:
    return check_name.partition(".")[0]
