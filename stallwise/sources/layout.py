"""Write copies of a store that are clustered for lookups or bucketed for joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.operators.frames import summarize, union_all
from stallwise.schema import STORED_TABLES, TABLES
from stallwise.session import new_work_dir
from stallwise.sources import files
from stallwise.sources.store import Source, Store
from stallwise.sources.tables import LAYOUTS


def write_clustered(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write a clustered copy of each large table to ``target/<table>``, overwriting any existing copy.

    The target becomes a store, and later jobs preserve its layout. Returns the row count and ID range of each partition,
    read back from the written files. The notification log is also clustered, but is excluded from the result.
    """
    store = Store.open(spark, source)
    target = files.qualify_path(spark, target or new_work_dir(spark, "clustered"))
    if any(f"{target}/{name}" in store.paths_of(name) for name in LAYOUTS):
        raise ValueError(
            f"The source reads from {target}, so the copies there cannot be replaced"
        )
    store = clustered(store, *filter(store.has, LAYOUTS)).save(target)
    written_df = union_all(
        store.own(name)
        .read()
        .selectExpr(
            f"'{name}' AS table_name",
            f"{'_folder' if layout.folder else repr('all')} AS folder_value",
            f"{TABLES[name].key} AS id",
        )
        for name, layout in LAYOUTS.items()
        if name in STORED_TABLES
    )
    return summarize(
        written_df,
        "table_name",
        "folder_value",
        row_count="count(*)",
        min_id="min(id)",
        max_id="max(id)",
    )


def clustered(store: Store, *tables: str) -> Store:
    """Return a store that saves the given tables in their lookup-optimized layouts."""
    for name in tables:
        store = store.laid_out(name, LAYOUTS[name])
    return store


def bucket_by_order(
    store: Store, target: str, num_buckets: int, prefix: str = "by_order"
) -> Store:
    """Copy orders, payments and shipments into new catalog tables bucketed by ``order_id``, and return a store over them.

    Joins between them then need no shuffle. Order items are excluded because one very large order would skew its
    bucket, and Spark cannot split a bucket the way it splits a skewed join partition.
    """
    for name in ("shop_order", "payment", "shipment"):
        writer = (
            store[name]
            .repartition(num_buckets, "order_id")
            .write.bucketBy(num_buckets, "order_id")
            .sortBy("order_id")
        )
        writer.saveAsTable(
            f"{prefix}_{name}", "parquet", path=f"{target}/{prefix}_{name}"
        )
        store = store.replace(name, store.spark.table(f"{prefix}_{name}"))
    return store
