"""First-come, first-served allocation of shared resources to all-or-nothing requests.

A rejected request consumes no supply, so a single running sum would reject too many later requests. Instead,
requests are resolved iteratively. Each pass decides only those whose outcome is certain, so the result matches serial
execution. Chains of dependent requests are processed in order: groups that share no resource run in parallel, and the
slices of a large group run speculatively in parallel, using estimates of the supply left by earlier slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from stallwise.operators.components import connected_components
from stallwise.operators.frames import derive, lookup_join, summarize, union_all
from stallwise.operators.timeline import Timeline, total
from stallwise.session import materialize, rolling_scratch, scratch_space, slice_rows

# A pass that leaves more than this fraction of claims pending has stalled on a chain of dependent requests.
_STALL_RATIO = 0.9


def find_rejected_requests(claims: DataFrame) -> DataFrame:
    """Return the ``seq`` of every request that cannot be fulfilled when requests are processed in order.

    ``claims`` has one row per request and resource: ``seq``, ``resource``, ``wanted`` (above 0) and
    ``supply``, the resource's initial amount. It is read several times, so it should be cheap to compute.
    """
    max_rows = slice_rows(claims.sparkSession)
    rejected_dfs, prev_pending_count = [], None
    with scratch_space(claims.sparkSession) as retain:
        while True:
            rejected_dfs.append(_find_unsatisfiable_claimants(claims))
            claims = materialize(filter_contested_claims(claims))
            pending_count = claims.count()
            if pending_count <= max_rows:
                if pending_count:
                    rejected_dfs.append(
                        _serve_in_order(derive(claims, group="0L"))
                        .filter("NOT served")
                        .select("seq")
                    )
                return retain(union_all(rejected_dfs))
            if prev_pending_count and pending_count > _STALL_RATIO * prev_pending_count:
                decisions_df, prev_pending_count = (
                    _allocate_in_slices(
                        _assign_slices(assign_conflict_groups(claims, "seq"), max_rows),
                        max_rows,
                    ),
                    None,
                )
                rejected_dfs.append(decisions_df.filter("NOT served").select("seq"))
            else:
                decisions_df, prev_pending_count = (
                    materialize(_find_guaranteed_requests(claims)),
                    pending_count,
                )
            claims = _drop_resolved_claims(claims, decisions_df)


def filter_contested_claims(claims: DataFrame, claimant_col: str = "seq") -> DataFrame:
    """Return the claims whose outcome can depend on processing order.

    These are the claims on oversubscribed resources, after excluding claimants that would be rejected in any order.
    """
    claims = lookup_join(
        claims,
        _find_unsatisfiable_claimants(claims, claimant_col),
        claimant_col,
        "left_anti",
    )
    oversubscribed_df = summarize(
        claims, "resource", is_scarce="sum(wanted) > max(supply)"
    ).filter("is_scarce")
    return lookup_join(claims, oversubscribed_df, "resource", "left_semi")


def assign_conflict_groups(claims: DataFrame, claimant_col: str) -> DataFrame:
    """Add a ``group`` id for claimants connected through shared resources. A hash collision only merges two groups."""
    edges_df = claims.selectExpr(
        f"{claimant_col} AS node", "xxhash64(resource) AS other"
    )
    return claims.join(
        connected_components(edges_df).selectExpr(
            f"node AS {claimant_col}", "root AS group"
        ),
        claimant_col,
    )


def _find_unsatisfiable_claimants(
    claims: DataFrame, claimant_col: str = "seq"
) -> DataFrame:
    return claims.filter("wanted > supply").select(claimant_col).distinct()


def _find_guaranteed_requests(claims: DataFrame) -> DataFrame:
    """Return requests that fit even if all earlier pending ones are served. The first pending request always does."""
    cumulative_df = Timeline.of(claims, ["resource"]).scan(ahead=total("wanted")).rows
    return summarize(
        cumulative_df, "seq", served="every(ahead + wanted <= supply)"
    ).filter("served")


def _assign_slices(claims: DataFrame, max_rows: int) -> DataFrame:
    """Split each group into slices of about ``max_rows`` claims, keeping each request within one slice.

    The ``slice`` id is its first ``seq``. A request too large for one task is excluded, along with all later requests
    in its group, and left to the regular passes.
    """
    claims = materialize(claims)
    request_timeline = Timeline.of(
        summarize(claims, "group", "seq", size="count(*)"), ["group"]
    )
    cumulative_df = request_timeline.scan(
        ahead=total("size"), oversized=total(f"int(size > {max_rows})")
    ).rows
    slices_df = cumulative_df.filter(
        f"oversized = 0 AND size <= {max_rows}"
    ).selectExpr(
        "seq", f"min(seq) OVER (PARTITION BY group, ahead DIV {max_rows}) AS slice"
    )
    return materialize(lookup_join(claims.drop("group"), slices_df, "seq", "inner"))


def _allocate_in_slices(claims: DataFrame, max_rows: int) -> DataFrame:
    """Allocate all slices in parallel, iterating until their opening balances converge.

    Each slice starts from the supply that earlier slices left in the previous pass. A group's first slice always has
    the correct opening balance, so every pass finalises at least one more slice and the result matches serial
    execution. Most slices are unaffected by the others, and only those whose opening balance changed are recomputed.
    """
    spark = claims.sparkSession
    balance_keys = ["slice", "resource"]
    balances_df = summarize(
        claims,
        *balance_keys,
        supply="max(supply)",
        demand="sum(wanted)",
        size="count(*)",
    )
    balances_df = derive(balances_df, opening="-1L", taken="0L")
    decisions_df = None
    with rolling_scratch(spark) as iterations:
        for _ in iterations:
            cumulative_df = (
                Timeline.of(balances_df, ["resource"], ["slice"])
                .scan(gone=total("taken"))
                .rows
            )
            balances_df = materialize(
                derive(
                    cumulative_df, guess="least(demand, greatest(supply - gone, 0))"
                ).drop("gone")
            )
            stale_df = summarize(
                balances_df, "slice", size="sum(size)", is_stale="any(guess <> opening)"
            ).filter("is_stale")
            stale_df = materialize(stale_df)
            if not (stale_claim_count := stale_df.selectExpr("sum(size)").first()[0]):
                return (
                    claims.selectExpr("seq", "false AS served")
                    if decisions_df is None
                    else decisions_df.drop("slice")
                )

            refreshed_df = derive(
                balances_df.join(stale_df, "slice", "left_semi"), opening="guess"
            ).drop("taken")
            stale_claims_df = claims.join(
                refreshed_df.select(*balance_keys, "opening"), balance_keys
            )
            new_decisions_df = _serve_in_order(
                derive(stale_claims_df, group="slice", supply="opening"),
                tasks=stale_claim_count // max_rows + 1,
            )
            resolved_df = materialize(claims.join(new_decisions_df, "seq"))
            allocated_df = summarize(
                resolved_df, *balance_keys, taken="sum(IF(served, wanted, 0))"
            )
            balances_df = union_all(
                [
                    balances_df.join(stale_df, "slice", "left_anti"),
                    refreshed_df.join(allocated_df, balance_keys),
                ]
            )
            unchanged_dfs = (
                []
                if decisions_df is None
                else [decisions_df.join(stale_df, "slice", "left_anti")]
            )
            decisions_df = materialize(
                union_all(
                    [
                        *unchanged_dfs,
                        resolved_df.select("slice", "seq", "served").distinct(),
                    ]
                )
            )


def _serve_in_order(claims: DataFrame, tasks: int = 1) -> DataFrame:
    """Process each group's requests sequentially. Callers must ensure that each group fits in one slice."""

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        seqs, served = [], []
        for _, group_rows in groupby(rows, itemgetter(0)):
            remaining = {}
            for seq, request_rows in groupby(group_rows, itemgetter(1)):
                new_remaining = {
                    resource: remaining.get(resource, supply) - requested
                    for *_, resource, requested, supply in request_rows
                }
                seqs.append(seq)
                served.append(min(new_remaining.values()) >= 0)
                if served[-1]:
                    remaining.update(new_remaining)
        yield pa.record_batch(
            {"seq": pa.array(seqs, pa.int64()), "served": pa.array(served, pa.bool_())}
        )

    partitioned_df = claims.select(
        "group", "seq", "resource", "wanted", "supply"
    ).repartition(tasks, "group")
    return partitioned_df.sortWithinPartitions("group", "seq").mapInArrow(
        allocate_partition, "seq bigint, served boolean"
    )


def _drop_resolved_claims(claims: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the pending claims, with the amounts allocated to served requests deducted from their supply.

    Applying the deduction to earlier pending claims is safe: a request is only served out of order when
    the supply covers both it and all of those claims.
    """
    joined_df = lookup_join(claims, decisions_df, "seq")
    allocated_df = summarize(
        joined_df.filter("served"), "resource", taken="sum(wanted)"
    )
    pending_df = lookup_join(
        joined_df.filter("served IS NULL"), allocated_df, "resource"
    )
    return derive(pending_df, supply="supply - coalesce(taken, 0)").drop(
        "served", "taken"
    )
