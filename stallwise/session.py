"""Spark session configuration, the shared working directory and fault-tolerant materialization of intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from itertools import count
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stallwise.sources import files

T = TypeVar("T")

SLICE_ROWS_SETTING = "spark.stallwise.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
MAX_CONCURRENT_JOBS = 12

_SCRATCH_DIR: ContextVar[str | None] = ContextVar("scratch", default=None)
_APPLICATION_SCRATCH_DIRS: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()

_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Iterative jobs rerun the same stages many times; the default codegen cache of 100 classes forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Every AQE update posts the full plan description to the listeners, and the default explain mode is the slowest.
    "spark.sql.ui.explainMode": "simple",
    # Capturing a call site for every Column operation multiplies the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("stallwise").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization even if it adds a shuffle, unless the user has already set the option."""
    if spark.conf.get(_SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(_SKEW_JOIN_SETTING, "true")


def slice_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a task processes sequentially before the key is split."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="stallwise-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for use when the caller specifies no output location."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so the result survives executor loss.

    Parquet works better than an RDD checkpoint here. It is much smaller, supports column pruning, and gives
    the optimizer real size statistics, so joining a small change set never shuffles a large table. The files
    are deleted when the enclosing ``scratch_space`` exits, or otherwise when the application ends.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def is_plain_scan(rows: DataFrame) -> bool:
    """Check whether ``rows`` is a file scan with only deterministic filters and projections, so needs no materializing."""
    plan = rows._jdf.queryExecution().analyzed()
    if not plan.deterministic():
        return False
    while plan.nodeName() in ("Project", "Filter") and plan.subqueries().isEmpty():
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def materialize_bucketed(
    rows: DataFrame, bucket_key: str, num_buckets: int
) -> DataFrame:
    """Materialize ``rows`` bucketed by ``bucket_key``, so joins on that key need not shuffle the result.

    Intended for data with few keys per task. Spark only reads bucketing metadata from the catalog, so an
    external table is registered temporarily.
    """
    spark = rows.sparkSession
    table_name = f"stallwise_{uuid.uuid4().hex}"
    rows.write.bucketBy(num_buckets, bucket_key).saveAsTable(
        table_name, "parquet", path=files.qualify_path(spark, new_scratch_path(spark))
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all data materialized inside the block on exit, which invalidates any DataFrames derived from it.

    Yields a function that materializes a DataFrame in the outer scope, so that it outlives the block.
    """
    scratch_dir = new_scratch_path(spark)
    outer_context = copy_context()
    token = _SCRATCH_DIR.set(scratch_dir)
    try:
        yield lambda df: outer_context.run(materialize, df)
    finally:
        _SCRATCH_DIR.reset(token)
        files.remove_temp_dir(spark, scratch_dir)


@contextmanager
def rolling_scratch(spark: SparkSession) -> Iterator[Iterator[int]]:
    """Yield a 1-based iteration counter. Data materialized in iteration n is deleted when iteration n + 2 starts."""
    scratch_dir = new_scratch_path(spark)

    def generate_iterations() -> Iterator[int]:
        for iteration in count(1):
            files.remove_temp_dir(spark, f"{scratch_dir}/{iteration - 2}")
            _SCRATCH_DIR.set(f"{scratch_dir}/{iteration}")
            yield iteration

    token = _SCRATCH_DIR.set(scratch_dir)
    try:
        yield generate_iterations()
    finally:
        _SCRATCH_DIR.reset(token)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the enclosing ``scratch_space`` exits, or otherwise on application exit."""
    return f"{_SCRATCH_DIR.get() or _get_application_scratch_dir(spark)}/{uuid.uuid4().hex}"


def _get_application_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc not in _APPLICATION_SCRATCH_DIRS:
        scratch_dir = new_work_dir(spark, "scratch")
        fs, hadoop_path = files.resolve_path(spark, scratch_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _APPLICATION_SCRATCH_DIRS[sc] = scratch_dir
    return _APPLICATION_SCRATCH_DIRS[sc]
