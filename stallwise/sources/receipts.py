"""A store's commit log: one numbered receipt (commit record) for every run that has modified it.

A run writes its receipt once all its changes are staged, and marks it done once they are published. A run that fails
before writing its receipt has changed nothing. One that fails afterwards is completed by the next writer.
"""

from __future__ import annotations

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from stallwise.sources import files


def get_last_run_number(spark: SparkSession, folder: str) -> int:
    """Return the latest run number, or 0. Uses exponential search, as a stream writes too many receipts to list."""

    def is_missing(run_number: int) -> bool:
        return not files.exists(spark, _path(folder, run_number, "json"))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def read(spark: SparkSession, folder: str, run_number: int) -> dict:
    """Read a run's receipt. Its ``staged`` entry is empty if the run is marked done."""
    receipt = json.loads(files.read_text(spark, _path(folder, run_number, "json")))
    return (
        receipt | {"staged": {}}
        if files.exists(spark, _path(folder, run_number, "done"))
        else receipt
    )


def write(spark: SparkSession, folder: str, run_number: int, receipt: dict) -> None:
    """Write a run's receipt. Raises FileExistsError if another run has already committed with this number."""
    files.create_text(
        spark, _path(folder, run_number, "json"), json.dumps(receipt, indent=1)
    )


def mark_done(spark: SparkSession, folder: str, run_number: int) -> None:
    files.create_text(spark, _path(folder, run_number, "done"), "")


def _path(folder: str, run_number: int, extension: str) -> str:
    return f"{folder}/_runs/{run_number:08d}.{extension}"
