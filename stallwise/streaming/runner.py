"""Helpers for reading a table's files as a stream and running streaming queries."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stallwise.operators.frames import union_all
from stallwise.schema import TABLES
from stallwise.sources import files
from stallwise.sources.store import Source, Store, sole_writer, steady


@dataclass(frozen=True)
class Feed:
    """File source and trigger settings for a stream.

    By default a stream reads the store's own table, processes all new files, and stops.
    With a trigger ``interval`` such as "1 minute" it keeps running.
    """

    path: str | None = None
    files_per_batch: int | None = None
    interval: str | None = None

    def read(
        self, spark: SparkSession, table: str, default_paths: Sequence[str] = ()
    ) -> DataFrame:
        """Stream rows from ``path`` if set, otherwise from ``default_paths``. The paths must exist."""
        paths = [self.path] if self.path else default_paths
        if missing := [path for path in paths if not files.exists(spark, path)]:
            raise FileNotFoundError(missing[0])
        return union_all(self.watch(spark, table, path) for path in paths)

    def watch(self, spark: SparkSession, table: str, path: str) -> DataFrame:
        """Stream rows from a file or directory, which need not exist yet, using the table's declared schema."""
        reader = spark.readStream.schema(TABLES[table].ddl).option(
            "recursiveFileLookup", "true"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file source accepts a single file, or a path that does not exist yet, only as a glob pattern.
        root, relative_path = re.fullmatch(
            r"([^:]+:(?://[^/]*)?)/(.*)", files.qualify_path(spark, path)
        ).groups()
        return reader.parquet(f"{root}/{{{files.literal_pattern(relative_path)}}}")

    def start(self, writer: DataStreamWriter, target: str) -> StreamingQuery:
        """Start the query, resuming from the checkpoint under ``target``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{target}/_checkpoint")
            .trigger(**trigger)
            .start()
        )


def await_and_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_initial_snapshot(
    spark: SparkSession, source: Source, target: str, tables: Sequence[str]
) -> Store:
    """Return a snapshot of ``tables`` as of the first start of the stream at ``target``, unaffected by later jobs.

    Source files are immutable and are read in place; tables that jobs rewrite are copied. The snapshot's ``note``
    records the source store's version as ``source_run``.
    """
    with sole_writer(spark, f"{target}/start") as snapshot:
        if snapshot.version:
            return snapshot
        with steady(spark, source) as store:
            return store.keeping(*tables).save(
                snapshot.folder, source_run=store.version
            )
