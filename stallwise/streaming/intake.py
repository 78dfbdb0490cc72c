"""Exactly-once ingestion of the request stream, partitioned by request kind.

A duplicate can arrive at any time, so no watermark can expire the deduplication state, and a streaming
``dropDuplicates`` would hold every ``seq`` in executor state and send all duplicates of one to a single task.
Instead, duplicates are collapsed before the shuffle and the seen ``seq`` values are stored in Parquet. Each batch
reads only the values from its own minimum ``seq`` onwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.conditions import in_constants
from stallwise.functions.times import utc_date
from stallwise.operators.frames import derive, summarize
from stallwise.schema import REQUEST_KINDS
from stallwise.session import new_work_dir
from stallwise.sources.store import Source, Store, empty_table
from stallwise.streaming.revising import (
    ledger_table,
    run_request_stream,
    deduplicate_requests,
)
from stallwise.streaming.runner import Feed

QUARANTINE_ROUTE = "quarantine"


def stream_request_intake(
    spark: SparkSession, source: Source, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Append each request once, unchanged, to ``target/requests/route=<kind>``; unknown kinds go to quarantine.

    Returns the count and ``seq`` range per route and UTC date, read back from the written partitions.
    """
    target = target or new_work_dir(spark, "request_intake")
    output_path = f"{target}/requests"
    ledger = ledger_table(spark, target)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        """Write the batch's new requests. A retried batch overwrites only its own partitions."""
        new_df = deduplicate_requests(ledger.read(batch_id), batch_df)
        writer = derive(_add_route(new_df), batch=f"{batch_id}L").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(output_path, mode="overwrite", partitionBy=["route", "batch"])
        ledger.append(new_df.select("seq"), batch_id)

    run_request_stream(write_batch, None, Store.open(spark, source), target, feed)
    ingested_df = spark.read.schema(
        _add_route(empty_table(spark, "request_log")).schema
    ).parquet(output_path)
    return summarize(
        derive(ingested_df, request_date=utc_date("ts")),
        "route",
        "request_date",
        request_count="count(*)",
        first_seq="min(seq)",
        last_seq="max(seq)",
    )


def _add_route(requests_df: DataFrame) -> DataFrame:
    return derive(
        requests_df,
        route=f"IF({in_constants('kind', REQUEST_KINDS)}, kind, '{QUARANTINE_ROUTE}')",
    )
