"""Streams whose requests arrive out of order but must be applied in ``seq`` order.

A late request can invalidate decisions that were already written, and no watermark bounds the lateness.
Every decision is therefore recorded in a ledger along with its prior state. A micro-batch rolls back only the
decisions that follow one of its requests for the same key, reprocesses them with the batch rule, and
appends the result. Shuffle volume scales with the batch size and lateness, not the length of the history,
and no key's history is ever held in a single task's state.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.conditions import IS_SUCCESS, in_constants
from stallwise.operators.frames import derive, lookup_join, summarize, union_all
from stallwise.operators.skipping import IdSpans
from stallwise.schema import get_request_columns
from stallwise.session import materialize, run_concurrently, scratch_space
from stallwise.sources.store import Source, Store, empty_table
from stallwise.streaming.history import History
from stallwise.streaming.runner import Feed, await_and_stop, get_initial_snapshot
from stallwise.streaming.scope import KeyScope, unhandled

# Store tables required by every request stream.
REQUEST_TABLES = ("request_log", "request_outcome")


@dataclass(frozen=True)
class KeyedRule:
    """A batch rule that processes each key independently.

    ``attach`` enriches requests with values from ``tables``, and ``decide`` assigns their outcomes. ``carried`` maps
    each attached column that requests modify to the decision columns holding its before and after values.
    The state table aggregates the decisions matching ``tracked`` per key. It has the ``carried`` columns, a count
    for each ``tallies`` condition, and the last non-null value of each ``marks`` expression.
    """

    kinds: tuple[str, ...]
    keys: tuple[str, ...]
    tables: tuple[str, ...]
    attach: Callable[[Store, DataFrame], DataFrame]
    decide: Callable[[DataFrame], DataFrame]
    carried: Mapping[str, tuple[str, str]]
    tracked: str = IS_SUCCESS
    tallies: Mapping[str, str] = field(default_factory=dict)
    marks: Mapping[str, str] = field(default_factory=dict)


class ReprocessingBatch(NamedTuple):
    """The ``requests`` to evaluate: new ones plus those of the ``undone`` decisions (``None`` without a ledger)."""

    requests: DataFrame
    undone: DataFrame | None


def ledger_table(spark: SparkSession, target: str) -> History:
    """Return the ledger of the stream at ``target``: one row per request received, with its current outcome."""
    return History(spark, f"{target}/ledger", ["seq"])


def read_skipped_requests(spark: SparkSession, target: str) -> DataFrame:
    """Read the requests that had no effect in the stream at ``target``, with their ``reason``."""
    return (
        ledger_table(spark, target)
        .read()
        .filter(f"NOT {IS_SUCCESS}")
        .withColumnRenamed("outcome", "reason")
    )


def run_keyed_rule(
    rule: KeyedRule, spark: SparkSession, source: Source, target: str, feed: Feed
) -> DataFrame:
    """Apply the rule to the request stream and return the state table."""
    store = get_initial_snapshot(spark, source, target, (*rule.tables, *REQUEST_TABLES))
    state = History(store.spark, f"{target}/state", rule.keys)
    run_request_stream(
        partial(_process_batch, rule, store, target, state),
        rule.kinds,
        store,
        target,
        feed,
    )
    return state.read()


def run_request_stream(
    batch_handler: Callable[[DataFrame, int], None],
    kinds: Sequence[str] | None,
    store: Store,
    target: str,
    feed: Feed,
) -> None:
    """Call ``batch_handler`` on each micro-batch, filtered to ``kinds`` if given.

    If no ledger exists afterwards, the handler is called with an empty batch so that it can create its tables.
    """

    def filter_by_kind(df: DataFrame) -> DataFrame:
        return (
            df.filter(in_constants("kind", kinds)).selectExpr(
                *get_request_columns(*kinds)
            )
            if kinds
            else df
        )

    def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_space(store.spark):
            batch_handler(batch, batch_id)

    request_log = feed.read(store.spark, "request_log", store.paths_of("request_log"))
    await_and_stop(
        feed.start(
            filter_by_kind(request_log).writeStream.foreachBatch(handle_with_cleanup),
            target,
        )
    )
    if ledger_table(store.spark, target).read() is None:
        handle_with_cleanup(filter_by_kind(empty_table(store.spark, "request_log")), 0)


def deduplicate_requests(
    prior_decisions: DataFrame | None, batch: DataFrame
) -> DataFrame:
    """Deduplicate the batch and drop requests that are already in the ledger."""
    deduplicated = materialize(batch.distinct())
    if prior_decisions is None:
        return deduplicated
    return materialize(
        deduplicated.join(
            IdSpans.of(deduplicated, "seq").filter(prior_decisions), "seq", "left_anti"
        )
    )


def prepare_reprocessing(
    prior_decisions: DataFrame | None, batch: DataFrame, keys: Sequence[str]
) -> ReprocessingBatch:
    """Deduplicate a batch and find the decisions it may invalidate: those with the same key and a higher ``seq``."""
    if prior_decisions is None:
        return ReprocessingBatch(batch.distinct(), None)
    new_requests = deduplicate_requests(prior_decisions, batch)
    undone = materialize(
        find_later_decisions(
            filter_from_min_seq(prior_decisions, new_requests), new_requests, keys
        )
    )
    return ReprocessingBatch(
        union_all([new_requests, undone.select(*batch.columns)]), undone
    )


def find_later_decisions(
    prior_decisions: DataFrame, new_requests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the decisions with a higher ``seq`` than the earliest new request for the same key."""
    min_seq_by_key = summarize(new_requests, *keys, _rewind="min(seq)")
    return (
        lookup_join(prior_decisions, min_seq_by_key, keys, "inner")
        .filter("seq > _rewind")
        .drop("_rewind")
    )


def filter_from_min_seq(prior_decisions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the decisions at or after the requests' minimum ``seq``.

    The bound is a literal, so that predicate pushdown can use Parquet statistics to skip the older part of the ledger.
    """
    min_seq = requests.selectExpr("min(seq)").first()[0]
    return prior_decisions.filter("false" if min_seq is None else f"seq >= {min_seq}")


def _process_batch(
    rule: KeyedRule,
    store: Store,
    target: str,
    state: History,
    batch: DataFrame,
    batch_id: int,
) -> None:
    ledger = ledger_table(store.spark, target)
    requests, undone = prepare_reprocessing(
        ledger.read(batch_id), unhandled(store, batch), rule.keys
    )
    if undone is None:
        enriched = rule.attach(store, requests)
        prior_state = None
    else:
        scope = KeyScope.of(store, requests)
        affected_state = scope.filter(state.read(batch_id)).join(
            requests.select(*rule.keys).distinct(), list(rule.keys)
        )
        prior_state = materialize(_roll_back_state(rule, affected_state, undone))
        enriched = _resume_from_state(
            rule, rule.attach(scope.narrow(store), requests), prior_state
        )

    decisions = materialize(rule.decide(enriched))
    next_state = _compute_next_state(rule, prior_state, decisions)
    run_concurrently(
        store.spark,
        [
            partial(ledger.append, decisions, batch_id),
            partial(state.append, next_state, batch_id),
        ],
    )


def _roll_back_state(
    rule: KeyedRule, current_state: DataFrame, undone: DataFrame
) -> DataFrame:
    """Return the state rows as they were before the undone decisions.

    The ``marks`` columns are not rolled back: any value set by an undone decision is overwritten by a new decision.
    """
    rollbacks = summarize(
        undone.filter(rule.tracked),
        *rule.keys,
        _reverted="count(*)",
        **{
            f"_{name}": f"min_by({before}, seq)"
            for name, (before, _) in rule.carried.items()
        },
        **{
            f"_{name}": f"count_if({condition})"
            for name, condition in rule.tallies.items()
        },
    )
    return current_state.join(rollbacks, list(rule.keys), "left").selectExpr(
        *rule.keys,
        *(f"nvl2(_reverted, _{name}, {name}) AS {name}" for name in rule.carried),
        *(f"{name} - coalesce(_{name}, 0) AS {name}" for name in rule.tallies),
        *rule.marks,
    )


def _resume_from_state(
    rule: KeyedRule, enriched: DataFrame, prior_state: DataFrame
) -> DataFrame:
    """Take each key's initial values from its state row, falling back to the stored values."""
    state_values = prior_state.selectExpr(
        *rule.keys, *(f"{name} AS _resumed_{name}" for name in rule.carried)
    )
    initial_exprs = {
        name: f"coalesce(_resumed_{name}, {name})" for name in rule.carried
    }
    return derive(
        lookup_join(enriched, state_values, rule.keys), **initial_exprs
    ).select(*enriched.columns)


def _compute_next_state(
    rule: KeyedRule, prior_state: DataFrame | None, decisions: DataFrame
) -> DataFrame:
    """Return the updated state rows for the keys affected by the decisions."""
    batch_state = summarize(
        decisions.filter(rule.tracked),
        *rule.keys,
        **{name: f"max_by({after}, seq)" for name, (_, after) in rule.carried.items()},
        **{name: f"count_if({condition})" for name, condition in rule.tallies.items()},
        **{
            name: f"max_by({expr}, nvl2({expr}, seq, NULL))"
            for name, expr in rule.marks.items()
        },
    )
    if prior_state is None:
        return batch_state
    prior_values = prior_state.selectExpr(
        *rule.keys, *(f"{name} AS _{name}" for name in (*rule.tallies, *rule.marks))
    )
    return derive(
        batch_state.join(prior_values, list(rule.keys), "left"),
        **{name: f"{name} + coalesce(_{name}, 0)" for name in rule.tallies},
        **{name: f"coalesce({name}, _{name})" for name in rule.marks},
    ).select(*batch_state.columns)
