"""Tests for store persistence: jobs are atomic and idempotent, and never assign the same ID twice."""

from __future__ import annotations
from itertools import islice
from pathlib import Path
from types import SimpleNamespace

import pytest

from stallwise import Store
from stallwise.plans.stock import adjust_stock, move_stock
from stallwise.reports.products import low_stock
from stallwise.session import (
    is_plain_scan,
    materialize,
    rolling_scratch,
    run_concurrently,
    scratch_space,
    get_shared_dir,
)
from stallwise.sources import files
from stallwise.sources.store import ConcurrentChange
from tests import shops
from tests.helpers import read_saved_rows, values


def write_shop_with_requests(directory, *request_specs, tables=None):
    return shops.write(
        (tables or shops.corner_shop())
        | {"request_log": shops.requests(*request_specs)},
        directory,
    )


def product(spark, store_path, product_id):
    return next(
        row
        for row in read_saved_rows(Store.open(spark, store_path), "product")
        if row["product_id"] == product_id
    )


def test_rerunning_job_is_idempotent(spark, tmp_path):
    store_path = write_shop_with_requests(
        tmp_path, ("stock_delta", {"product_id": 1, "quantity": -20})
    )
    assert values(adjust_stock(spark, store_path, store_path), "stock_after") == [24]
    assert adjust_stock(spark, store_path, store_path).isEmpty()
    assert product(spark, store_path, 1)["stock_quantity"] == 24


def test_incremental_run_resumes_from_saved_state(spark, tmp_path):
    stock_delta = ("stock_delta", {"product_id": 1, "quantity": -20})
    store_path = write_shop_with_requests(tmp_path / "shop", stock_delta)
    adjust_stock(spark, store_path, store_path)
    shops.write_table(
        "request_log",
        shops.requests(stock_delta, stock_delta, stock_delta),
        tmp_path / "later.parquet",
    )
    store = Store.open(spark, store_path).reading(
        "request_log", str(tmp_path / "later.parquet")
    )
    assert sorted(values(adjust_stock(spark, store, store_path), "seq", "outcome")) == [
        (2, "applied"),
        (3, "insufficient_stock"),
    ]


def test_job_failing_before_commit_has_no_effect_and_can_be_rerun(
    spark, tmp_path, monkeypatch
):
    store_path = write_shop_with_requests(
        tmp_path, ("stock_delta", {"product_id": 1, "quantity": -20})
    )

    def fail_commit(*_):
        raise OSError("stopped after the tables were written")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "create_text", fail_commit)
        adjust_stock(spark, store_path, store_path)
    assert product(spark, store_path, 1)["stock_quantity"] == 44

    adjust_stock(spark, store_path, store_path)
    assert product(spark, store_path, 1)["stock_quantity"] == 24


def test_stale_store_keeps_its_snapshot_and_cannot_overwrite_newer_version(
    spark, tmp_path
):
    store_path = write_shop_with_requests(
        tmp_path, ("stock_delta", {"product_id": 1, "quantity": -20})
    )
    stale_store = Store.open(spark, store_path)
    adjust_stock(spark, store_path, store_path)

    assert values(
        stale_store["product"].filter("product_id = 1"), "stock_quantity"
    ) == [44]
    with pytest.raises(ConcurrentChange):
        move_stock(stale_store).store.save(store_path)


def test_rejects_int32_stock_overflow_and_preserves_column_type(spark, tmp_path):
    store_path = write_shop_with_requests(
        tmp_path,
        *(("stock_delta", {"product_id": 1, "quantity": 2**31 - n}) for n in (44, 45)),
    )
    adjust_stock(spark, store_path, store_path)
    store = Store.open(spark, store_path)
    store.check_schema("product")
    assert values(store["rejected_request"], "seq", "reason") == [(1, "stock_overflow")]
    assert product(spark, store_path, 1)["stock_quantity"] == 2**31 - 1
    assert ("stock_quantity", "int") in low_stock(spark, store_path).dtypes


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in uri
        for uri in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_space_removes_only_its_own_files(spark):
    outside_df = materialize(spark.range(3))
    with scratch_space(spark):
        (inside_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        scratch_files = [
            Path(uri.removeprefix("file://")) for uri in inside_df.inputFiles()
        ]
        assert scratch_files and all(path.exists() for path in scratch_files)
    assert not any(path.exists() for path in scratch_files)
    assert outside_df.count() == 3


def test_rolling_scratch_retains_only_last_two_iterations(spark):
    with rolling_scratch(spark) as iterations:
        file_uris = [
            materialize(spark.range(iteration)).inputFiles()[0]
            for iteration in islice(iterations, 4)
        ]
    assert [Path(uri.removeprefix("file://")).exists() for uri in file_uris] == [
        False,
        False,
        True,
        True,
    ]


def test_is_plain_scan_accepts_only_file_scans_with_filters_and_projections(spark):
    materialized_df = materialize(spark.range(3))
    assert is_plain_scan(materialized_df.filter("id > 0").selectExpr("id + 1"))
    assert not any(
        map(
            is_plain_scan,
            (
                spark.range(3),
                materialized_df.distinct(),
                materialized_df.selectExpr("rand()").select("*"),
            ),
        )
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
