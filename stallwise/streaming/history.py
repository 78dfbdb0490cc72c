"""An append-only Parquet changelog of a stream's keyed output, where the latest row per key is the current state."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stallwise.operators.frames import derive
from stallwise.sources import files
from stallwise.sources.readings import has_success_marker, write_with_success_marker


@dataclass(frozen=True)
class History:
    """A table partitioned by ``batch``, where each partition holds only the rows that its micro-batch changed.

    Retries are idempotent: a replayed batch reads only earlier batches and overwrites its own partition.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]

    def append(self, df: DataFrame, batch_id: int) -> None:
        write_with_success_marker(df, self._path(batch_id))

    def read(self, before: int | None = None, since: int = 0) -> DataFrame | None:
        """Return the latest row per key among batches in ``[since, before)``, or None if there are no such batches.

        Spark pushes key filters below the window, and keeps only each task's latest rows before the shuffle.
        """
        partition_dirs = (
            name
            for name in files.list_names(self.spark, self.folder)
            if name.startswith("batch=")
        )
        all_batch_ids = (int(name.removeprefix("batch=")) for name in partition_dirs)
        batch_ids = sorted(
            i for i in all_batch_ids if i >= since and (before is None or i < before)
        )
        # Only the last batch can still be in progress.
        if batch_ids and not has_success_marker(self.spark, self._path(batch_ids[-1])):
            batch_ids.pop()
        if not batch_ids:
            return None
        df = self.spark.read.option("basePath", self.folder).parquet(
            *map(self._path, batch_ids)
        )
        if len(batch_ids) > 1:
            row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY batch DESC)"
            df = derive(df, _age=row_number_expr).filter("_age = 1")
        return df.drop("batch", "_age")

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"
