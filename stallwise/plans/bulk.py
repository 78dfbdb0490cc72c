"""Bulk inserts, updates and deletes on any table, for changes that no request kind covers.

Constraints and business rules apply just as they do to requests. An insert validates each row individually; an
update or delete is atomic, like a single SQL statement. Violating rows are recorded in ``rejected_row``.
Conditions and values are Spark SQL expressions over the table's columns.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stallwise.functions.conditions import IS_SUCCESS, violates_constraints
from stallwise.functions.messages import MESSAGE_TEMPLATES, notification_columns
from stallwise.functions.money import totals_mismatch
from stallwise.functions.times import DEFAULT_RUN_TIME, timestamp_literal
from stallwise.operators.allocation import find_rejected_requests
from stallwise.operators.changes import get_missing_column_defaults
from stallwise.operators.frames import (
    derive,
    lookup_join,
    flag_existing_keys,
    flag_matched_rows,
    summarize,
    union_all,
)
from stallwise.operators.ranking import add_row_number
from stallwise.operators.skipping import IdSpans
from stallwise.plans import carts
from stallwise.plans.deletes import removed_rows, restricting_children, without_deleted
from stallwise.plans.job import Applied, run_step
from stallwise.plans.notifications import notify
from stallwise.plans.prices import DEFAULT_ACTOR, log_price_changes
from stallwise.plans.statuses import set_statuses
from stallwise.reports.measures import order_totals
from stallwise.schema import LOG_TABLES, STORED_TABLES, TABLES
from stallwise.session import materialize
from stallwise.sources.deliveries import CORRUPT_RECORD_COLUMN, read_new_files
from stallwise.sources.store import Source, Store, empty_table

log = logging.getLogger(__name__)


class RuleViolation(ValueError):
    """Raised when a bulk change would violate a constraint or a business rule."""


def bulk_insert(
    spark: SparkSession,
    source: Source,
    table: str,
    path: str,
    target: str | None = None,
    file_format: str = "parquet",
    run_time: datetime = DEFAULT_RUN_TIME,
    strict: bool = True,
    options: Sequence[str] = (),
) -> DataFrame:
    """Load Parquet, JSON or CSV rows into a table, casting types and filling in omitted columns and ids.

    ``path`` is a file, folder or glob pattern. Loading is incremental, so repeated calls process only new records.
    Returns each new record with its ``outcome`` and ``file_path``. A malformed line is rejected like a row that
    violates a rule, and does not consume an id. If ``strict``, any rejection raises RuleViolation and nothing is saved.
    ``options`` such as ``sep=;`` go to Spark's reader; a CSV file with line breaks in values needs ``multiLine=true``.
    """

    def insert_step(store: Store) -> Applied:
        return _raise_if_rejected(
            load_files(
                store, table, path, file_format, run_time, _parse_settings(options)
            ),
            strict,
        )

    return run_step(insert_step, spark, source, target).details


def bulk_update(
    spark: SparkSession,
    source: Source,
    table: str,
    where: str,
    assign: Sequence[str],
    target: str | None = None,
    actor: str = DEFAULT_ACTOR,
    run_time: datetime = DEFAULT_RUN_TIME,
    strict: bool = True,
) -> DataFrame:
    """Apply assignments such as ``price = price * 0.9`` to the matching rows, and return their ``outcome``.

    A rejected update changes no table. It raises RuleViolation if ``strict``; otherwise the violating rows are recorded.
    Updates are idempotent: repeating an identical update with the same ``run_time`` matches no rows.
    """
    assignments = _parse_settings(assign)
    run_key = json.dumps(
        ["update", table, where, assignments, timestamp_literal(run_time)]
    )

    def update_step(store: Store) -> Applied:
        if run_key in store.runs:
            log.warning(
                "Nothing is updated, as the store has already had the change %s",
                run_key,
            )
            return Applied(
                store,
                update_matching(
                    store, table, "false", assignments, actor, run_time
                ).details,
            )
        updated_store, details = _raise_if_rejected(
            update_matching(store, table, where, assignments, actor, run_time), strict
        )
        was_rejected = not details.filter("outcome = 'violation'").isEmpty()
        return Applied(
            updated_store if was_rejected else updated_store.with_run(run_key), details
        )

    return run_step(update_step, spark, source, target).details


def bulk_correct(
    spark: SparkSession,
    source: Source,
    table: str,
    path: str,
    target: str | None = None,
    order: str = "seq",
    actor: str = DEFAULT_ACTOR,
    run_time: datetime = DEFAULT_RUN_TIME,
    strict: bool = True,
) -> DataFrame:
    """Update a table from a Parquet feed of primary keys and new values, such as a price list or a courier's report.

    See ``update_from_rows`` for value precedence and the result. A rejected feed changes no table, and raises
    RuleViolation if ``strict``. Values are absolute, so replaying a feed adds no audit records or notifications.
    """

    def correct_step(store: Store) -> Applied:
        return _raise_if_rejected(
            update_from_rows(
                store, table, spark.read.parquet(path), order, actor, run_time
            ),
            strict,
        )

    return run_step(correct_step, spark, source, target).details


def bulk_delete(
    spark: SparkSession,
    source: Source,
    table: str,
    where: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    strict: bool = True,
    without: Sequence[str] = (),
) -> DataFrame:
    """Delete the matching rows, cascade the delete to their children, and return both.

    A row matches only if it has no children in the tables listed in ``without``. A rejected delete changes no table.
    It raises RuleViolation if ``strict``; otherwise the restricted rows are recorded and returned.
    """

    def delete_step(store: Store) -> Applied:
        return _raise_if_rejected(
            delete_matching(store, table, where, without, run_time), strict
        )

    return run_step(delete_step, spark, source, target).details


def load_files(
    store: Store,
    table: str,
    path: str,
    file_format: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    options: Mapping[str, str] | None = None,
) -> Applied:
    """Insert the records at ``path`` that the store has not had, and quarantine the lines that cannot be parsed.

    The details are those of ``insert_rows``, with each record's ``file_path`` and the text of a ``corrupt_record``.
    """
    batch = read_new_files(store, table, path, file_format, options)
    if batch is None:
        log.info("No file at %s is new for %s", path, table)
        detail_cols = (
            "outcome",
            "reason",
            *["message"] * (table == "shop_order"),
            "file_path",
            "corrupt_record",
        )
        return Applied(
            store,
            derive(
                empty_table(store.spark, table),
                **dict.fromkeys(detail_cols, "string(NULL)"),
            ),
        )

    updated_store, outcomes_df = insert_rows(
        store,
        table,
        batch.records.filter(f"{CORRUPT_RECORD_COLUMN} IS NULL"),
        "place",
        run_time,
    )
    updated_store = batch.mark_loaded(
        updated_store, outcomes_df.filter("reason IS NULL"), timestamp_literal(run_time)
    )
    lineage_df = batch.records.selectExpr(
        "place", "file_path", f"{CORRUPT_RECORD_COLUMN} AS corrupt_record"
    )
    details = derive(
        outcomes_df.join(lineage_df, "place", "right").drop("place"),
        outcome="coalesce(outcome, 'rejected')",
        reason="nvl2(corrupt_record, 'cannot be parsed', reason)",
    )
    corrupt_df = details.filter("corrupt_record IS NOT NULL")
    return Applied(
        _record_rejected_rows(
            updated_store,
            table,
            "insert",
            corrupt_df,
            "struct(file_path, corrupt_record)",
            run_time,
        ),
        details,
    )


def insert_rows(
    store: Store,
    table: str,
    df: DataFrame,
    order: str,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> Applied:
    """Insert ``df`` in the order of its ``order`` column. It may have any of the table's columns, in any castable type.

    A column takes its default if it is missing from ``df`` or listed in the row's ``_omitted`` array.
    Unless ids are provided, the n-th row consumes the n-th next id. A new order notifies its customer. A cart line for
    a product already in the cart is merged into the existing lines; both inserts and merges update the cart's timestamp.
    The details are the rows with ``order``, ``outcome`` (inserted, merged or rejected), the rejection ``reason`` and,
    for orders, the ``message``.
    """
    spec = TABLES[table]
    provided_cols = [name for name in TABLES[table].columns if name in df.columns]
    cast_exprs = {
        name: f"try_cast({name} AS {spec[name].type})" for name in provided_cols
    }
    df = df.select(
        *dict.fromkeys([order, *provided_cols, *{"_omitted"} & set(df.columns)])
    )
    staged_df = derive(
        add_row_number(df, [order]).withColumnRenamed("position", "seq"),
        ts=timestamp_literal(run_time),
    )
    if "_omitted" in df.columns:
        defaults = get_missing_column_defaults(staged_df.select("ts"), spec)
        cast_exprs = {
            name: f"IF(array_contains(_omitted, '{name}'), {defaults[name]}, {cast_exprs[name]})"
            for name in provided_cols
        }
    staged_df = derive(
        staged_df,
        asked=f"struct({', '.join(provided_cols) or f'bigint(NULL) AS {spec.key}'})",
        **cast_exprs,
    )
    if spec.key not in provided_cols:
        staged_df = staged_df.withColumn(spec.key, store.last_id(table) + col("seq"))
    staged_df = derive(staged_df, **get_missing_column_defaults(staged_df, spec))
    checked_df = _flag_duplicates(
        store,
        table,
        materialize(_flag_constraint_violations(store, table, staged_df, spec.columns)),
        provided_cols,
    )
    checked_df = derive(checked_df, outcome="nvl2(reason, 'rejected', 'inserted')")

    if table == "cart_item":
        updated_store, checked_df = _upsert_cart_lines(store, checked_df)
    else:
        updated_store = store.append(table, checked_df.filter("reason IS NULL"))
    details = checked_df.select(
        *dict.fromkeys([order, *spec.columns]), "outcome", "reason"
    )
    if table == "shop_order":
        details = derive(
            details, message=f"nvl2(reason, NULL, {MESSAGE_TEMPLATES['order_placed']})"
        )
        notifications = checked_df.filter("reason IS NULL").selectExpr(
            "*", *notification_columns("order_placed"), "ts AS notified_at"
        )
        updated_store = notify(updated_store, notifications).store
    return Applied(
        _record_rejected_rows(
            updated_store, table, "insert", checked_df, "asked", run_time
        ),
        details,
    )


def update_matching(
    store: Store,
    table: str,
    where: str,
    assignments: Mapping[str, str],
    actor: str = DEFAULT_ACTOR,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> Applied:
    """Update the matching rows, unless any new value violates a rule.

    Product, order and cart timestamps are updated, price changes are audited and totals are validated. Payment and
    delivery changes advance the order status and notify the customer. The details are the matched rows after the
    update, with their ``old`` values, the requested values (``asked``), ``outcome`` (applied, violation or undone)
    and the violation ``reason``.
    """
    spec = TABLES[table]
    _validate_columns(assignments, spec.columns[1:])
    requested_sql = ", ".join(
        f"({value}) AS {name}" for name, value in assignments.items()
    )
    cast_exprs = {
        name: f"try_cast(asked.{name} AS {spec[name].type})" for name in assignments
    }
    matched_df = derive(
        store[table].filter(where), old="struct(*)", asked=f"struct({requested_sql})"
    )
    return _update(
        store,
        table,
        matched_df,
        store[table].filter(f"({where}) IS NOT TRUE"),
        cast_exprs,
        actor,
        run_time,
    )


def update_from_rows(
    store: Store,
    table: str,
    df: DataFrame,
    order: str,
    actor: str = DEFAULT_ACTOR,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> Applied:
    """Update by primary key from ``df``, which has ``order``, the key and some table columns in any castable type.

    For each key and column, the latest non-null value by ``order`` is used, with ties going to the greater value. If
    there is none, the stored value is kept. The values are applied as one update, with the rules and details of
    ``update_matching``. Keys missing from the table are reported as not_found and do not cause a rejection; null and
    uncastable keys are reported together as a single row.
    """
    spec = TABLES[table]
    provided_cols = [name for name in df.columns if name not in (order, spec.key)]
    _validate_columns(provided_cols, spec.columns[1:])
    if not provided_cols:
        raise ValueError(f"The rows give no column of {table} to set")
    latest_values_sql = ", ".join(
        f"max(nvl2({name}, struct(`{order}`, {name}), NULL)).{name} AS {name}"
        for name in provided_cols
    )
    keyed_df = df.withColumn(spec.key, col(spec.key).try_cast("bigint"))
    updates_df = materialize(
        summarize(keyed_df, spec.key, asked=f"struct({latest_values_sql})")
    )

    cast_exprs = {
        name: f"nvl2(asked.{name}, try_cast(asked.{name} AS {spec[name].type}), {name})"
        for name in provided_cols
    }
    id_spans = IdSpans.of(updates_df, spec.key)
    matched_df = derive(id_spans.filter(store[table]), old="struct(*)").join(
        updates_df, spec.key
    )
    unmatched_df = store[table].join(updates_df, spec.key, "left_anti")
    updated_store, details = _update(
        store, table, matched_df, unmatched_df, cast_exprs, actor, run_time
    )
    not_found_df = derive(
        updates_df.join(id_spans.filter(store[table]), spec.key, "left_anti"),
        outcome="'not_found'",
    )
    return Applied(updated_store, union_all([id_spans.filter(details), not_found_df]))


def _update(
    store: Store,
    table: str,
    matched_df: DataFrame,
    unmatched_df: DataFrame,
    assignments: Mapping[str, str],
    actor: str,
    run_time: datetime,
) -> Applied:
    """Apply the assignments atomically to ``matched_df``, which must have the ``old`` and ``asked`` struct columns."""
    spec = TABLES[table]
    matched_df = derive(
        matched_df, seq=spec.key, ts=timestamp_literal(run_time), **assignments
    )
    matched_df = _flag_constraint_violations(store, table, matched_df, assignments)
    matched_df = materialize(
        _flag_update_conflicts(store, table, matched_df, unmatched_df, assignments)
    )

    if not matched_df.filter("reason IS NOT NULL").isEmpty():
        log.warning("An update of %s was refused; rejected_row lists why", table)
        updated_store = _record_rejected_rows(
            store, table, "update", matched_df, "asked", run_time
        )
        outcome_expr = "nvl2(reason, 'violation', 'undone')"
    else:
        updated_store = _apply_update_side_effects(
            store, table, matched_df, unmatched_df, assignments, actor
        )
        outcome_expr = "'applied'"
    outcomes_df = matched_df.selectExpr(
        spec.key, "old", "asked", f"{outcome_expr} AS outcome", "reason"
    )
    return Applied(updated_store, updated_store[table].join(outcomes_df, spec.key))


def delete_matching(
    store: Store,
    table: str,
    where: str,
    without: Sequence[str] = (),
    run_time: datetime = DEFAULT_RUN_TIME,
) -> Applied:
    """Delete the matching rows that have no children in the ``without`` tables, unless a foreign key restricts any.

    The details have ``table_name``, ``row_id``, ``outcome`` (deleted, cascaded or restricted) and, for restricted rows,
    the ``reason``.
    """
    key = TABLES[table].key
    matched_df = derive(
        store[table].filter(where), row="struct(*)", reason="string(NULL)"
    )
    for child in without:
        matched_df = matched_df.join(
            store[child].select(key).distinct(), key, "left_anti"
        )
    for child in (
        child for child in restricting_children(table) if child not in without
    ):
        matched_df = _set_rejection_reason(
            flag_matched_rows(matched_df, store[child], [key], "_found"),
            "_found",
            f"needed by a {child}",
        )
    matched_df = materialize(matched_df)

    def build_details(
        name: str, df: DataFrame, outcome: str, reason_expr: str = "string(NULL)"
    ) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"{TABLES[name].key} AS row_id",
            f"'{outcome}' AS outcome",
            f"{reason_expr} AS reason",
        )

    if not (restricted_df := matched_df.filter("reason IS NOT NULL")).isEmpty():
        log.warning("A delete from %s was refused; rejected_row lists why", table)
        updated_store = _record_rejected_rows(
            store, table, "delete", restricted_df, "row", run_time
        )
        return Applied(
            updated_store, build_details(table, restricted_df, "restricted", "reason")
        )

    deleted_keys = {table: matched_df.selectExpr(key, "0L AS removed_at")}
    updated_store = without_deleted(store, deleted_keys)
    if table == "cart_item":
        updated_store = carts.update_cart_timestamps(
            updated_store, derive(matched_df, seq=key, ts=timestamp_literal(run_time))
        )
    details_per_table = (
        build_details(name, removed_df, "deleted" if name == table else "cascaded")
        for name in (*STORED_TABLES, *LOG_TABLES)
        if (removed_df := removed_rows(store, name, deleted_keys)) is not None
    )
    return Applied(updated_store, union_all(details_per_table))


def _raise_if_rejected(result: Applied, strict: bool) -> Applied:
    if strict and (rejected_row := result.details.filter("reason IS NOT NULL").first()):
        raise RuleViolation(
            f"Nothing was changed, because of this row ({rejected_row.reason}): {rejected_row.asDict()}"
        )
    return result


def _parse_settings(settings: Iterable[str]) -> dict[str, str]:
    return {
        name.strip(): value
        for name, _, value in (setting.partition("=") for setting in settings)
    }


def _validate_columns(
    provided_cols: Iterable[str], allowed_cols: Sequence[str]
) -> None:
    if unknown_cols := sorted(set(provided_cols) - set(allowed_cols)):
        raise ValueError(f"Cannot set {unknown_cols}; the columns are {allowed_cols}")


def _set_rejection_reason(df: DataFrame, condition: str, reason: str) -> DataFrame:
    """Set ``reason`` on the rows that meet the condition and do not already have one."""
    return derive(
        df, reason=f"coalesce(reason, IF({condition}, '{reason}', NULL))"
    ).drop("_found")


def _flag_constraint_violations(
    store: Store, table: str, df: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Add ``reason``, the first type, constraint or foreign key violation in ``columns``. ``asked`` has the raw values."""
    spec = TABLES[table]
    df = derive(df, reason="string(NULL)")
    for name in df.schema["asked"].dataType.names:
        df = _set_rejection_reason(
            df,
            f"asked.{name} IS NOT NULL AND {name} IS NULL",
            f"{name} does not fit its type",
        )
    for name in columns:
        df = _set_rejection_reason(
            df,
            violates_constraints(spec[name], name),
            f"{name} is missing or not allowed",
        )
    for fk in (fk for fk in spec.foreign_keys if fk.name in columns):
        df = flag_existing_keys(df, store[fk.parent], fk.name, "_found")
        df = _set_rejection_reason(df, "NOT _found", f"{fk.name} is unknown")
    return df


def _flag_duplicates(
    store: Store, table: str, df: DataFrame, provided_cols: Sequence[str]
) -> DataFrame:
    """Flag new rows that duplicate a unique key of an existing row or of a row inserted earlier in the batch."""
    spec = TABLES[table]
    unique_keys = [*([(spec.key,)] if spec.key in provided_cols else []), *spec.unique]
    if not unique_keys:
        return df
    for columns in unique_keys:
        df = _set_rejection_reason(
            flag_matched_rows(df, store[table], columns, "_found"),
            "_found",
            f"{', '.join(columns)} is taken",
        )
    df = materialize(df)
    key_values_sql = ", ".join(
        f"to_json(struct({', '.join(columns)}))" for columns in unique_keys
    )
    claims_df = df.filter("reason IS NULL").selectExpr(
        "seq",
        f"explode(array({key_values_sql})) AS resource",
        "1L AS wanted",
        "1L AS supply",
    )
    return _set_rejection_reason(
        flag_existing_keys(df, find_rejected_requests(claims_df), "seq", "_found"),
        "_found",
        "repeats an earlier row",
    )


def _flag_update_conflicts(
    store: Store,
    table: str,
    matched_df: DataFrame,
    unmatched_df: DataFrame,
    assigned_cols: Iterable[str],
) -> DataFrame:
    """Flag updated rows that violate a unique constraint, or whose new total does not match their order lines."""
    for columns in (
        columns for columns in TABLES[table].unique if set(columns) & set(assigned_cols)
    ):
        duplicate_keys = summarize(
            union_all([matched_df, unmatched_df]), *columns, _found="count(*) > 1"
        ).filter("_found")
        matched_df = _set_rejection_reason(
            lookup_join(matched_df, duplicate_keys, columns),
            "_found",
            f"{', '.join(columns)} is taken",
        )
    if "total_amount" in assigned_cols:
        is_mismatch = f"asked.total_amount IS NOT NULL AND {totals_mismatch('total_amount', 'coalesce(order_total, 0)')}"
        matched_df = _set_rejection_reason(
            matched_df.join(order_totals(store), "order_id", "left"),
            is_mismatch,
            "total_amount is not its lines",
        )
    return matched_df


def _upsert_cart_lines(store: Store, checked_df: DataFrame) -> Applied:
    """Apply the valid rows as cart additions. The details are all rows with their final outcome."""
    additions = derive(
        checked_df.filter("reason IS NULL").drop("outcome"), kind="'cart_add'"
    )
    decisions = materialize(
        carts.decide_cart_changes(carts.with_cart_quantities(store, additions))
    )
    outcomes_df = derive(
        decisions,
        outcome="IF(applied, IF(level_before > 0, 'merged', 'inserted'), 'rejected')",
        reason="IF(applied, NULL, 'the merged quantity does not fit its type')",
    )
    updated_store = carts.apply_to_carts(store, decisions.filter(IS_SUCCESS)).store
    return Applied(
        updated_store,
        union_all(
            [
                outcomes_df.select(*checked_df.columns),
                checked_df.filter("reason IS NOT NULL"),
            ]
        ),
    )


def _apply_update_side_effects(
    store: Store,
    table: str,
    matched_df: DataFrame,
    unmatched_df: DataFrame,
    assigned_cols: Iterable[str],
    actor: str,
) -> Store:
    def replace_matched_rows(df: DataFrame) -> Store:
        return store.replace(
            table,
            union_all([unmatched_df, df]),
            only=matched_df.select(TABLES[table].key),
        )

    if table == "product":
        price_changes = matched_df.filter("price <> old.price").withColumn(
            "changed_by", lit(actor)
        )
        price_changes = derive(
            price_changes, old_price="old.price", new_price="price"
        ).drop("old", "asked")
        return log_price_changes(
            replace_matched_rows(derive(matched_df, updated_at="ts")), price_changes
        ).store
    if table == "shop_order" and "updated_at" not in assigned_cols:
        return replace_matched_rows(derive(matched_df, updated_at="ts"))
    if table == "cart_item":
        return carts.update_cart_timestamps(
            replace_matched_rows(matched_df), matched_df
        )
    if (status_col := f"{table}_status") in assigned_cols:
        requests = matched_df.selectExpr(
            "seq", "ts", f"'set_{table}' AS kind", "order_id", f"{status_col} AS status"
        )
        return set_statuses(
            replace_matched_rows(
                derive(matched_df, **{status_col: f"old.{status_col}"})
            ),
            requests,
            (f"set_{table}",),
        ).store
    return replace_matched_rows(matched_df)


def _record_rejected_rows(
    store: Store,
    table: str,
    operation: str,
    df: DataFrame,
    content_expr: str,
    run_time: datetime,
) -> Store:
    rejected_df = df.filter("reason IS NOT NULL").selectExpr(
        f"{TABLES[table].key} AS row_id",
        f"'{table}' AS table_name",
        f"'{operation}' AS change",
        "reason",
        f"to_json({content_expr}) AS content",
        f"{timestamp_literal(run_time)} AS ts",
    )
    return store.append("rejected_row", rejected_df)
