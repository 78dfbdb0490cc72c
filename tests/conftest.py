from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stallwise import build_session
from stallwise.session import SLICE_ROWS_SETTING
from tests import shops

pytest.register_assert_rewrite("tests.helpers")

# Thousands of tiny Spark jobs need little heap but a large code cache for generated code.
TEST_JVM_OPTIONS = "-XX:+UseParallelGC -Xmn384m -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A small local session in a time zone far from UTC, to catch results that depend on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.retainedExecutions": "1",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": TEST_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def slicing_spark(spark: SparkSession) -> SparkSession:
    """A session that treats any key with more than 12 rows as a hot key, so small inputs exercise skew handling."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "12")
    return session


@pytest.fixture(scope="module")
def side_by_side(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[..., dict[object, Future]]]:
    """Yield a function that submits a check for each selected value of a test parameter and returns the futures.

    A Spark job on a few rows is dominated by single-threaded query planning, so the module's cases run concurrently
    and each test waits only for its own future.
    """
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]

    def submit_checks(
        parameter: str, check: Callable[[object], None]
    ) -> dict[object, Future]:
        return {
            case[parameter]: pool.submit(check, case[parameter])
            for case in selected_cases
            if parameter in case
        }

    pool = ThreadPoolExecutor(min(6, os.cpu_count() or 1))
    yield submit_checks
    pool.shutdown(cancel_futures=True)


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_sample() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def corner_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write(shops.corner_shop(), tmp_path_factory.mktemp("corner_shop"))


@pytest.fixture(scope="session")
def crowded_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write(
        shops.crowded_shop(seed=1), tmp_path_factory.mktemp("crowded_shop")
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write({}, tmp_path_factory.mktemp("empty_shop"))
