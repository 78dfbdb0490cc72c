"""Assertions and utilities shared across test modules."""

from __future__ import annotations

import contextlib
import io
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stallwise import Store
from stallwise.schema import (
    LOG_TABLES,
    STORED_TABLES,
    SUCCESS_OUTCOMES,
    TABLES,
    get_request_columns,
)
from stallwise.sources.tables import RANGE_IDS_SETTING
from tests.serial_shop import SerialShop
from tests.shops import SOURCE_TABLES

# New rows in these tables may be assigned any ID greater than the existing maximum.
_GENERATED_ID_TABLES = (
    "cart",
    "cart_item",
    "order_item",
    "payment",
    "shipment",
    "review",
)


def records(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def values(frame: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars if exactly one column is requested."""
    rows = [
        tuple(row[name] for name in columns or frame.columns) for row in records(frame)
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def read_saved_rows(store: Store, name: str) -> list[dict]:
    """Read a saved table with PyArrow, bypassing Spark."""
    return [
        row
        for path in store.paths_of(name)
        for row in pq.read_table(path.removeprefix("file:")).to_pylist()
    ]


def get_query_plan(frame: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        frame.explain(mode)
    return output.getvalue()


def create_partitioned_copy(
    spark: SparkSession, source: str, target: Path, ids_per_partition: int
) -> str:
    """Rewrite all tables into a new store with small ID-range partitions and return its path."""
    session = spark.newSession()
    session.conf.set(RANGE_IDS_SETTING, str(ids_per_partition))
    store = Store.open(session, source)
    for name in (*STORED_TABLES, *LOG_TABLES):
        store = store.replace(name, store[name])
    store.save(str(target))
    return str(target)


def list_data_files(store_dir: str | Path) -> set[str]:
    """Return the relative paths of a store's Parquet files, skipping empty files in table directories."""
    paths = (
        path
        for path in Path(store_dir).glob("[!_]*/**/*.parquet")
        if pq.read_metadata(path).num_rows
    )
    return {
        str(path.relative_to(store_dir))
        for path in (*paths, *Path(store_dir).glob("*.parquet"))
    }


def get_changed_partitions(store_dir: str, files_before: set[str]) -> set[str]:
    return {
        str(Path(name).parent) for name in files_before ^ list_data_files(store_dir)
    }


def assert_same_rows(
    actual: Iterable[dict], expected: Iterable[dict], columns: Sequence[str]
) -> None:
    """Compare rows, ignoring order and the last four digits of tracking numbers. Missing columns count as null."""

    def count_rows(rows: Iterable[dict]) -> Counter:
        return Counter(
            tuple(_mask_tracking_suffix(row.get(name)) for name in columns)
            for row in rows
        )

    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    assert (
        actual_counts == expected_counts
    ), f"{columns}\nunexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"


def assert_returns(frame: DataFrame, expected: Iterable[dict]) -> None:
    assert_same_rows(records(frame), expected, frame.columns)


def assert_same_tables(
    store: Store, model: SerialShop, free_ids: Sequence[str] = ()
) -> None:
    free_ids = (*_GENERATED_ID_TABLES, *free_ids)
    actual = {name: read_saved_rows(store, name) for name in model.rows}
    expected = {name: list(rows.values()) for name, rows in model.rows.items()}
    for name, rows in actual.items():
        ids = [row[TABLES[name].key] for row in rows]
        assert len(ids) == len(set(ids)), f"{name} has repeated ids"
        if name in free_ids and (new_ids := set(ids) - model.stored_ids[name]):
            assert min(new_ids) > max(model.stored_ids[name], default=0)
        actual_rows, expected_rows = (
            _drop_generated_ids(name, tables, model, name in free_ids)
            for tables in (actual, expected)
        )
        assert_same_rows(actual_rows, expected_rows, TABLES[name].columns)


def assert_outcomes_recorded(store: Store, processed: list[dict]) -> None:
    """Assert that every request's outcome is logged and that rejected requests retain their original payload."""
    kinds = {request["kind"] for request in processed}
    outcomes, rejected = (
        [row for row in read_saved_rows(store, name) if row["kind"] in kinds]
        for name in ("request_outcome", "rejected_request")
    )
    assert_same_rows(outcomes, processed, ["seq", "kind", "outcome"])
    expected_rejected = [
        request | {"reason": request["outcome"]}
        for request in processed
        if request["outcome"] not in SUCCESS_OUTCOMES
    ]
    known_kinds = {
        request["kind"] for request in processed if request["outcome"] != "unknown_kind"
    }
    assert_same_rows(
        rejected, expected_rejected, [*get_request_columns(*known_kinds), "reason"]
    )


def run_in_duckdb(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(
    frame: DataFrame, query: str, data_dir: str, ordered: bool = True
) -> None:
    """Assert that the schema and rows match the query's result in DuckDB.

    Row order is also checked if ``ordered`` is true and the query has a top-level ORDER BY.
    """
    actual = frame.toArrow()
    expected = run_in_duckdb(query, data_dir)
    schemas = [
        [
            (field.name, re.sub(r", tz=.*\]", "]", str(field.type)))
            for field in table.schema
        ]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1]
    assert_same_rows(actual.to_pylist(), expected.to_pylist(), frame.columns)
    if ordered and "\nORDER BY" in query:
        assert actual.to_pylist() == expected.to_pylist()


def _mask_tracking_suffix(value: object) -> object:
    return (
        re.sub(r"(TRK\d+)\d{4}$", r"\1....", value) if isinstance(value, str) else value
    )


def _drop_generated_ids(
    name: str, tables: dict[str, list[dict]], model: SerialShop, has_generated_ids: bool
) -> Iterable[dict]:
    """Yield rows with newly generated IDs set to null. A cart item's ``cart_id`` is replaced by the owner's user ID."""
    key = TABLES[name].key
    user_id_by_cart = {cart["cart_id"]: cart["user_id"] for cart in tables["cart"]}
    for row in tables[name]:
        if has_generated_ids and row[key] not in model.stored_ids[name]:
            row = row | {key: None}
        yield (
            row | {"cart_id": user_id_by_cart[row["cart_id"]]}
            if name == "cart_item"
            else row
        )
