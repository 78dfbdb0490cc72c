"""Plain partitioned Parquet tables, with layouts that use data skipping in place of database indexes.

Partitioning lets a filter on month or status prune whole files, and limits how much a change rewrites. Sorting gives
each row group a narrow range of a foreign key, so that a lookup skips most of them. A table with two foreign keys is
clustered on a Hilbert curve, so each file covers a narrow range of both. Bloom filters help with the other columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, lit

from stallwise.functions.times import month_label, utc_date
from stallwise.operators.curves import add_hilbert_index
from stallwise.schema import LOG_TABLES, STORED_TABLES, TABLES, Table
from stallwise.session import slice_rows
from stallwise.sources import files

RANGE_IDS_SETTING = "spark.stallwise.rangeIds"
DEFAULT_RANGE_IDS = 8192

_TARGET_PARTITION_BYTES = 128 << 20
_MIN_PARTITIONS = 64
# A table too small to fill the minimum number of Hilbert tiles gets smaller tiles, down to the minimum row count.
_FEWEST_TILES, _FEWEST_TILE_ROWS = 16, 1000


@dataclass(frozen=True)
class Layout:
    """A table's physical layout. Each file is ordered by ``sort``, and ``tiled_with`` is a second clustering key.

    ``folder`` is the partition column. It is either a table column or derived: from the month of ``month_of``, from
    the run that wrote the row if ``by_run``, or from the expression ``ranges``.
    """

    sort: Sequence[str] = ()
    descending: Sequence[str] = ()
    folder: str | None = None
    month_of: str | None = None
    by_run: bool = False
    ranges: str | None = None
    tiled_with: str | None = None
    bloom_filters: Sequence[str] = ()

    @property
    def serves_filters(self) -> bool:
        """Whether queries can filter on the partition column, i.e. it holds months or a table column's values."""
        return bool(self.folder) and not (self.by_run or self.ranges)

    def folder_value(self, run: int) -> str:
        """Return the SQL expression for a row's partition value in this run. The value is empty if unpartitioned."""
        derived_expr = (
            month_label(utc_date(self.month_of))
            if self.month_of
            else str(run) if self.by_run else self.ranges
        )
        return f"coalesce(string({derived_expr or self.folder or 'NULL'}), '')"


# Layouts optimized for lookups by date, status and foreign key.
LAYOUTS = {
    "product": Layout(
        ("category_id", "price"), tiled_with="seller_id", bloom_filters=("seller_id",)
    ),
    "cart": Layout(("user_id",)),
    "cart_item": Layout(
        ("cart_id",), tiled_with="product_id", bloom_filters=("product_id",)
    ),
    "shop_order": Layout(
        ("user_id", "order_date"),
        ("order_date",),
        folder="order_month",
        month_of="order_date",
    ),
    "order_item": Layout(
        ("order_id",), tiled_with="product_id", bloom_filters=("product_id",)
    ),
    "payment": Layout(("order_id",), folder="payment_status"),
    "shipment": Layout(
        ("order_id",), folder="shipment_status", bloom_filters=("tracking_number",)
    ),
    "review": Layout(("product_id",), tiled_with="user_id", bloom_filters=("user_id",)),
    "notification": Layout(
        ("user_id", "is_read"), folder="notification_month", month_of="timestamp"
    ),
}


def choose_incremental_layout(
    spark: SparkSession, name: str, paths: Sequence[str]
) -> Layout:
    """Return the default layout for the table currently stored at ``paths``. It keeps small changes cheap.

    Ranges of consecutive ids are assigned to partitions round-robin. Recent rows, which change most often, then share
    few partitions, and the partition count is bounded by the table's size regardless of the id distribution.
    """
    if name not in (*STORED_TABLES, *LOG_TABLES):
        return (
            Layout(folder="run", by_run=True)
            if name in ("request_outcome", "rejected_request")
            else Layout()
        )
    key = TABLES[name].key
    ids_per_range = int(spark.conf.get(RANGE_IDS_SETTING, str(DEFAULT_RANGE_IDS)))
    num_partitions = max(
        _MIN_PARTITIONS,
        sum(files.size(spark, path) for path in paths) // _TARGET_PARTITION_BYTES,
    )
    return Layout(
        (key,),
        folder="id_range",
        ranges=f"pmod({key} DIV {ids_per_range}, {num_partitions})",
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A table stored at ``path``. DataFrames read or written have its columns plus the partition value ``_folder``."""

    spark: SparkSession
    table: Table
    layout: Layout
    path: str

    @property
    def ddl(self) -> str:
        """The table's DDL schema, including the partition column."""
        is_derived = self.layout.folder and self.layout.folder not in self.table.columns
        return (
            f"{self.table.ddl}, {self.layout.folder} string"
            if is_derived
            else self.table.ddl
        )

    def read(self, partition_filter: str | None = None) -> DataFrame:
        """Read all rows, or only the partitions that match a ``partition_filter`` such as ``>= '2024-06'``."""
        df = self.spark.read.schema(self.ddl).parquet(self.path)
        df = (
            df.filter(f"{self.layout.folder} {partition_filter}")
            if partition_filter
            else df
        )
        return df.selectExpr(
            *self.table.columns,
            f"coalesce({self.layout.folder or 'NULL'}, '') AS _folder",
        )

    def placed(self, df: DataFrame, run: int) -> DataFrame:
        """Cast to the declared types and add the partition value. Jobs reject values that would not fit the types."""
        cast_exprs = (
            f"CAST({column.name} AS {column.type}) AS {column.name}"
            for column in self.table.fields
        )
        return df.selectExpr(*cast_exprs, f"{self.layout.folder_value(run)} AS _folder")

    def write(self, df: DataFrame, overwrite: str | None = None) -> None:
        """Write rows to a new path, or ``overwrite`` their partitions ("dynamic") or the whole table ("static")."""
        layout = self.layout
        partition_cols = [self.layout.folder] if self.layout.folder else []
        df = df.withColumns(dict.fromkeys(partition_cols, col("_folder"))).drop(
            "_folder"
        )
        options = {
            f"parquet.bloom.filter.enabled#{name}": "true"
            for name in layout.bloom_filters
        }
        options |= {
            "parquet.bloom.filter.adaptive.enabled": "true",
            "partitionOverwriteMode": overwrite or "static",
        }
        writer = (
            self._arranged(df, partition_cols) if layout.sort else df
        ).write.options(**options)
        writer.parquet(
            self.path,
            mode="overwrite" if overwrite else "error",
            partitionBy=partition_cols,
        )

    def write_empty(self, partition_value: str) -> None:
        """Truncate a partition, which a dynamic overwrite cannot do."""
        partition_dir = files.partition_dir_name(
            self.spark, self.layout.folder, partition_value
        )
        columns = (
            lit(None).cast(column.type).alias(column.name)
            for column in self.table.fields
        )
        empty_df = self.spark.range(0).select(*columns).drop(self.layout.folder)
        empty_df.write.parquet(f"{self.path}/{partition_dir}", mode="overwrite")

    def _arranged(self, df: DataFrame, partition_cols: list[str]) -> DataFrame:
        """Repartition and sort for writing. Ranges end in the unique key, so skewed values spread over many files."""
        layout, key = self.layout, self.table.key
        order = [
            desc(name) if name in layout.descending else asc(name)
            for name in (*partition_cols, *layout.sort, key)
        ]
        if layout.ranges:
            return df.hint("rebalance", *partition_cols).sortWithinPartitions(*order)
        if layout.tiled_with and (num_tiles := self._tiles_for(df.count())) > 1:
            indexed_df = add_hilbert_index(
                df, layout.sort[0], layout.tiled_with, "_place"
            )
            return (
                indexed_df.repartitionByRange(num_tiles, "_place", key)
                .drop("_place")
                .sortWithinPartitions(*order)
            )
        return df.repartitionByRange(*order).sortWithinPartitions(*order)

    def _tiles_for(self, row_count: int) -> int:
        return max(
            math.ceil(row_count / slice_rows(self.spark)),
            min(_FEWEST_TILES, row_count // _FEWEST_TILE_ROWS),
        )
