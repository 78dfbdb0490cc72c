"""Score documents by cross-entropy difference (Moore and Lewis, "Intelligent Selection of Language Model
Training Data", 2010).

The target and background models share their vocabulary, order and smoothing: both are interpolated Kneser-Ney
bigram models. Bigram counts are exact and unpruned. They grow with the corpus, so they are stored in a sharded table
and document bigrams are shuffled to the matching shard. The vocabulary also grows, so it is a table too, joined to the
distinct words of each block of texts. Only the totals for the most frequent words are sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from stallwise.llm.batches import (
    select_id_and_text,
    lengths_to_offsets,
    release_memory,
    estimate_shard_count,
    assign_shards,
    sum_matrices,
    rebatch_by_text_size,
)
from stallwise.llm.bundles import (
    BUNDLE_SCHEMA,
    ShuffleRouter,
    concat_bundles,
    pack_columns,
    unpack_columns,
)
from stallwise.session import materialize, scratch_space

_BOUNDARY, _UNKNOWN, _FIRST_WORD = 0, 1, 2
_TARGET, _BACKGROUND = 0, 1
_WORD_BITS = 32
_WORD_MASK = (1 << _WORD_BITS) - 1
_MAX_WORD_ID = _WORD_MASK >> 1
_MICRONATS_PER_NAT = 1_000_000
_BLOCK_BYTES = 6 << 20
_MAX_SHARDS = 1 << 22


@dataclass(frozen=True)
class _Vocabulary:
    """A ``word`` to ``id`` lookup table with ``size`` rows. The most frequent words have ids below ``first_rare``."""

    ids: DataFrame
    size: int
    first_rare: int


class _BigramEncoder:
    """Encode texts as bigrams, performing the vocabulary lookup only once."""

    def __init__(self, texts: DataFrame, vocabulary: _Vocabulary) -> None:
        self.blocks = _encode_blocks(texts, vocabulary.ids)

    def bundled(
        self, bundle_fn: Callable[[np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch]
    ) -> DataFrame:
        """Apply ``bundle_fn`` to each block's per-token arrays: the ``doc_id`` null flag, ``doc_id`` and bigram."""

        def bundle_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    bundle_fn(*_build_token_records(*unpack_columns(payload.as_py())))
                    for payload in batch["payload"]
                )
                release_memory()

        return self.blocks.mapInArrow(bundle_blocks, BUNDLE_SCHEMA)


@dataclass(frozen=True)
class _KneserNeyStats:
    """Per-word statistics for a Kneser-Ney model. Bigram counts are supplied separately."""

    discount: float
    per_count: np.ndarray
    backoff: np.ndarray
    continuation: np.ndarray

    @classmethod
    def of(
        cls, discount: float, normalizer: int, totals: np.ndarray
    ) -> _KneserNeyStats:
        """Compute statistics from ``totals``. ``normalizer`` sums (predecessors + 1) over the whole vocabulary."""
        context_counts, successors, predecessors = totals.T
        per_count = 1 / np.maximum(context_counts, 1)
        backoff = np.where(context_counts > 0, discount * successors * per_count, 1.0)
        return cls(discount, per_count, backoff, (predecessors + 1) / normalizer)

    def loss(
        self, context: np.ndarray, word: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each bigram's negative log-likelihood in integer micronats, so that sums are order-independent."""
        discounted_prob = (
            np.maximum(counts - self.discount, 0) * self.per_count[context]
        )
        return np.rint(
            -_MICRONATS_PER_NAT
            * np.log(discounted_prob + self.backoff[context] * self.continuation[word])
        ).astype(np.int64)


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    max_vocabulary: int | None = None,
    min_count: int = 2,
    discount: float = 1.0,
    shard_tokens: int = 1_500_000,
    common_words: int = 250_000,
) -> DataFrame:
    """Score every document using a model trained on all of ``target`` and a background model trained on all ``docs``.

    Tokens are lower-cased, whitespace-separated words plus an end-of-text marker. The vocabulary contains every word
    that occurs at least ``min_count`` times in the target, optionally limited to the ``max_vocabulary`` most frequent
    (ties broken by byte order). All other words map to a single unknown token. Totals for the ``common_words`` most
    frequent words are sent to every task, which does not affect the result. The default ``discount`` fully discounts
    bigrams seen once, so a document gains little from being included in the counts itself.

    Returns one row per ``doc_id`` with ``n_tokens``, the mean losses ``target_loss`` and ``background_loss`` in nats,
    and their difference, ``score``. Lower scores are closer to the target. Rows that share an id, including null, are
    scored as one document. A null or empty text has only the end-of-text marker. An empty target gives a uniform model.
    """
    if not 0 < discount <= 1 or min(max_vocabulary or 0, common_words) < 0:
        raise ValueError(
            "discount must be above 0 and at most 1, and numbers of words cannot be negative"
        )
    docs = select_id_and_text(docs)
    target = select_id_and_text(target.withColumn("doc_id", lit(None)))
    num_shards = estimate_shard_count(docs.union(target), 6 * shard_tokens, _MAX_SHARDS)
    vocabulary = _build_vocabulary(
        target, max_vocabulary, min_count, common_words, num_shards
    )
    doc_encoder = _BigramEncoder(docs, vocabulary)
    first_rare_id = vocabulary.first_rare
    counts = materialize(
        _count_bigrams(_BigramEncoder(target, vocabulary), doc_encoder, num_shards)
    )
    common_totals = _collect_common_word_totals(counts, first_rare_id)
    distinct_counts = counts.agg(F.sum("in_target"), F.sum("in_background")).first()
    normalizers = [
        (num_bigrams or 0) + _FIRST_WORD + vocabulary.size
        for num_bigrams in distinct_counts
    ]

    # Very frequent bigrams skew lookups towards their shards, so replicate hot shards to spread the load.
    hot_shards_df = counts.select(
        "shard", ceil(col("lookups") / shard_tokens).alias("copies")
    ).filter("copies > 1")
    hot_shards = hot_shards_df.toArrow()
    replica_counts = np.ones(num_shards, np.int32)
    replica_counts[hot_shards["shard"].to_numpy()] = hot_shards["copies"].to_numpy()
    model_shards = counts.selectExpr("shard", "payload", "true AS is_counts")
    model_shards = model_shards.union(
        _distribute_rare_word_totals(counts, first_rare_id, num_shards).withColumn(
            "is_counts", lit(False)
        )
    )
    offsets_expr = (
        f"from_json('{lengths_to_offsets(replica_counts).tolist()}', 'array<long>')"
    )
    key_expr = f"explode(sequence(get({offsets_expr}, int(shard)), get({offsets_expr}, int(shard) + 1) - 1)) AS key"
    model_shards = model_shards.selectExpr(key_expr, "payload", "is_counts")
    router = ShuffleRouter(num_shards)

    def score_bigrams(query_bundles: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query_bundles):
            return query_bundles
        id_is_null, doc_ids, bigrams = concat_bundles(query_bundles)
        shard_bigrams, shard_losses = _compute_shard_losses(
            shard, common_totals, normalizers, discount
        )
        indices = np.searchsorted(shard_bigrams, bigrams)
        losses = [model_losses[indices] for model_losses in shard_losses]
        (id_is_null, doc_ids), sums = _sum_by_sorted_keys(
            [id_is_null, doc_ids], [np.ones_like(indices), *losses]
        )
        return pa.table(
            router.scatter(
                assign_shards(doc_ids, num_shards), id_is_null, doc_ids, *sums
            )
        )

    queries = _partition_bigrams(doc_encoder, replica_counts)
    partial_sums = router.relay(
        queries.groupBy("key")
        .cogroup(model_shards.groupBy("key"))
        .applyInArrow(score_bigrams, BUNDLE_SCHEMA)
    )
    sums = partial_sums.groupBy("key").applyInArrow(
        _sum_document_losses, "doc_id long, n_tokens long, target long, background long"
    )
    scale = col("n_tokens") * float(_MICRONATS_PER_NAT)
    return sums.select(
        "doc_id",
        "n_tokens",
        (col("target") / scale).alias("target_loss"),
        (col("background") / scale).alias("background_loss"),
        ((col("target") - col("background")) / scale).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of lower-cased words and the word count of each text."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    text_indices = pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
    return words.filter(is_non_empty), np.bincount(text_indices, minlength=len(texts))


def _build_token_records(
    id_is_null: np.ndarray,
    doc_ids: np.ndarray,
    lengths: np.ndarray,
    word_ids: np.ndarray,
) -> list[np.ndarray]:
    """Return per-token arrays of the ``doc_id`` null flag, ``doc_id`` and bigram (packed into one integer)."""
    tokens = np.insert(word_ids, lengths_to_offsets(lengths), _BOUNDARY)
    bigrams = tokens[:-1] << _WORD_BITS | tokens[1:]
    return [
        np.repeat(id_is_null > 0, lengths + 1),
        np.repeat(doc_ids, lengths + 1),
        bigrams,
    ]


def _split_bigrams(bigrams: np.ndarray) -> np.ndarray:
    """Unpack bigrams into a two-row array of context ids and word ids."""
    return np.stack([bigrams >> _WORD_BITS, bigrams & _WORD_MASK])


def _encode_blocks(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one ``payload`` per block, containing its document ids, document lengths and word ids.

    Each block is dictionary-encoded and looks up each distinct word once, so frequent words do not become hot keys.
    """

    def dictionary_encode_block(block: pa.RecordBatch) -> pa.RecordBatch:
        words, lengths = _tokenize(block["text"])
        encoded = words.dictionary_encode()
        id_is_null = block["doc_id"].is_null().to_numpy(zero_copy_only=False)
        payload = pack_columns(
            id_is_null,
            block["doc_id"].fill_null(0).to_numpy(),
            lengths,
            encoded.indices.to_numpy(),
        )
        distinct_words = pa.ListArray.from_arrays(
            [0, len(encoded.dictionary)], encoded.dictionary
        )
        return pa.record_batch({"payload": [payload], "words": distinct_words})

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(dictionary_encode_block, rebatch_by_text_size(batches, _BLOCK_BYTES))

    def map_to_vocabulary_ids(block: pa.Table, matches: pa.Table) -> pa.Table:
        *doc_columns, word_indices = concat_bundles(block)
        word_ids = np.full(word_indices.max(initial=0) + 1, _UNKNOWN)
        word_ids[matches["place"].to_numpy()] = matches["id"].to_numpy()
        return pa.table(
            {"payload": [pack_columns(*doc_columns, word_ids[word_indices])]}
        )

    with scratch_space(texts.sparkSession) as materialize_result:
        blocks = texts.mapInArrow(build_blocks, "payload binary, words array<string>")
        blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))
        block_words = blocks.select(
            col("block").alias("asker"), posexplode("words").alias("place", "word")
        )
        matches_by_block = (
            block_words.join(vocabulary.hint("merge"), "word")
            .drop("word")
            .groupBy("asker")
        )
        return materialize_result(
            blocks.drop("words")
            .groupBy("block")
            .cogroup(matches_by_block)
            .applyInArrow(map_to_vocabulary_ids, "payload binary")
        )


def _build_vocabulary(
    target: DataFrame,
    size: int | None,
    min_count: int,
    common_words: int,
    num_shards: int,
) -> _Vocabulary:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, 2 * _BLOCK_BYTES):
            yield pa.record_batch(
                _tokenize(block["text"])[0].value_counts().flatten(), ["word", "uses"]
            )

    counts = (
        target.mapInArrow(count_words, "word string, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    counts = materialize(counts.filter(col("uses") >= min_count))
    if size is not None:
        counts = materialize(_most_frequent_words(counts, size))
    common_counts = _most_frequent_words(counts, common_words).toArrow()
    words = common_counts["word"].combine_chunks()
    size = counts.count()
    first_rare_id = _FIRST_WORD + len(words)
    common_id_table = pa.table(
        {"word": words, "id": np.arange(_FIRST_WORD, first_rare_id)}
    )
    common_ids = target.sparkSession.createDataFrame(common_id_table)

    if len(words):
        last_word = words[-1].as_py()
        last_count = common_counts["uses"][-1].as_py()
        counts = counts.filter(
            (col("uses") < last_count)
            | ((col("uses") == last_count) & (col("word") > last_word))
        )
    shard_expr = f"pmod(xxhash64(word), {num_shards})"
    index_expr = f"bigint(row_number() OVER (PARTITION BY {shard_expr} ORDER BY word) - 1) * {num_shards} + {shard_expr}"
    ids = materialize(
        common_ids.union(
            counts.selectExpr("word", f"{first_rare_id} + {index_expr} AS id")
        )
    )
    if (ids.agg(F.max("id")).first()[0] or 0) > _MAX_WORD_ID:
        raise ValueError("the vocabulary must fit 31 bits")
    return _Vocabulary(ids, size, first_rare_id)


def _most_frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    # Find the frequency cutoff first, so that each task does not have to send its own top ``limit`` words.
    histogram = counts.groupBy("uses").count().orderBy(desc("uses")).collect()
    remaining = limit
    cutoff = 0
    for cutoff, num_words in histogram:
        if (remaining := remaining - num_words) <= 0:
            break
    return (
        counts.filter(col("uses") >= cutoff).orderBy(desc("uses"), "word").limit(limit)
    )


def _count_bigrams(
    target: _BigramEncoder, background: _BigramEncoder, num_shards: int
) -> DataFrame:
    """Return one row per shard: sorted bigrams with both models' counts, distinct bigrams per model and ``lookups``."""
    router = ShuffleRouter(num_shards)

    def compute_partial_counts(encoder: _BigramEncoder, model: int) -> DataFrame:
        def count_block(
            _id_is_null: np.ndarray, _doc_ids: np.ndarray, bigrams: np.ndarray
        ) -> pa.RecordBatch:
            bigrams, frequencies = np.unique(bigrams, return_counts=True)
            counts_by_model = [
                frequencies * (model == _TARGET),
                frequencies * (model == _BACKGROUND),
            ]
            return router.scatter(
                assign_shards(bigrams, num_shards), bigrams, *counts_by_model
            )

        return encoder.bundled(count_block)

    def merge_counts(key: tuple[pa.Scalar, ...], bundles: pa.Table) -> pa.Table:
        bigrams, *counts = concat_bundles(bundles)
        order = np.argsort(bigrams, kind="stable")
        (bigrams,), counts = _sum_by_sorted_keys(
            [bigrams[order]], [model_counts[order] for model_counts in counts]
        )
        distinct_counts = {
            name: [np.count_nonzero(model_counts)]
            for name, model_counts in zip(("in_target", "in_background"), counts)
        }
        lookups = counts[_BACKGROUND].sum()
        return pa.table(
            {
                "shard": key,
                "lookups": [lookups],
                **distinct_counts,
                "payload": [pack_columns(bigrams, *counts)],
            }
        )

    partial_counts = compute_partial_counts(target, _TARGET).union(
        compute_partial_counts(background, _BACKGROUND)
    )
    schema = (
        "shard long, lookups long, in_target long, in_background long, payload binary"
    )
    return (
        router.relay(partial_counts).groupBy("key").applyInArrow(merge_counts, schema)
    )


def _compute_word_totals(
    id_pairs: np.ndarray, counts_by_model: list[np.ndarray], num_words: int
) -> np.ndarray:
    """Count context occurrences, distinct successors and distinct predecessors per model for ids < ``num_words``."""
    context, word = np.minimum(id_pairs, num_words)
    totals = np.zeros((2, 3, num_words + 1), np.int64)
    for (context_counts, successors, predecessors), model_counts in zip(
        totals, counts_by_model
    ):
        np.add.at(context_counts, context, model_counts)
        np.add.at(successors, context[model_counts > 0], 1)
        np.add.at(predecessors, word[model_counts > 0], 1)
    return totals.reshape(6, num_words + 1).T[:num_words]


def _collect_common_word_totals(counts: DataFrame, num_words: int) -> np.ndarray:
    def compute_batch_totals(batch: pa.RecordBatch) -> np.ndarray:
        shards = (unpack_columns(payload.as_py()) for payload in batch["payload"])
        return sum(
            _compute_word_totals(_split_bigrams(bigrams), counts_by_model, num_words)
            for bigrams, *counts_by_model in shards
        )

    return sum_matrices(counts.select("payload"), compute_batch_totals, (num_words, 6))


def _distribute_rare_word_totals(
    counts: DataFrame, first_rare_id: int, num_shards: int
) -> DataFrame:
    """Aggregate rare-word totals across all shards and bundle them for each shard whose bigrams contain those words."""
    router = ShuffleRouter(num_shards)

    def compute_partial_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, payload in zip(batch["shard"].to_pylist(), batch["payload"]):
                bigrams, *counts_by_model = unpack_columns(payload.as_py())
                id_pairs = _split_bigrams(bigrams)
                is_rare = id_pairs >= first_rare_id
                rare_ids, id_pairs[is_rare] = np.unique(
                    id_pairs[is_rare], return_inverse=True
                )
                id_pairs[~is_rare] = len(rare_ids)
                partials = _compute_word_totals(
                    id_pairs, counts_by_model, len(rare_ids)
                ).T
                yield router.scatter(
                    rare_ids % num_shards,
                    np.full(len(rare_ids), shard),
                    rare_ids // num_shards,
                    *partials,
                )
            release_memory()

    def merge_totals(key: tuple[pa.Scalar, ...], bundles: pa.Table) -> pa.Table:
        source_shards, local_ids, *partials = concat_bundles(bundles)
        totals = np.zeros((len(partials), local_ids.max() + 1), np.int64)
        for total, partial in zip(totals, partials):
            np.add.at(total, local_ids, partial)
        return pa.table(
            router.scatter(
                source_shards,
                local_ids * num_shards + key[0].as_py(),
                *totals[:, local_ids],
            )
        )

    partial_totals = router.relay(
        counts.select("shard", "payload").mapInArrow(
            compute_partial_totals, BUNDLE_SCHEMA
        )
    )
    return router.relay(
        partial_totals.groupBy("key").applyInArrow(merge_totals, BUNDLE_SCHEMA)
    )


def _compute_shard_losses(
    shard: pa.Table, totals: np.ndarray, normalizers: list[int], discount: float
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a shard's sorted bigrams and their losses under each model, given the common-word ``totals``."""
    bigrams, *counts = concat_bundles(shard.filter(shard["is_counts"]))
    id_pairs = _split_bigrams(bigrams)
    if (is_rare := id_pairs >= len(totals)).any():
        rare_ids, *rare_totals = concat_bundles(
            shard.filter(pc.invert(shard["is_counts"]))
        )
        order = np.argsort(rare_ids)
        id_pairs[is_rare] = len(totals) + np.searchsorted(
            rare_ids[order], id_pairs[is_rare]
        )
        totals = np.concatenate([totals, np.column_stack(rare_totals)[order]])
    models = (
        _KneserNeyStats.of(discount, *model_args)
        for model_args in zip(normalizers, np.hsplit(totals, 2))
    )
    return bigrams, [
        model.loss(*id_pairs, model_counts)
        for model, model_counts in zip(models, counts)
    ]


def _partition_bigrams(
    doc_encoder: _BigramEncoder, replica_counts: np.ndarray
) -> DataFrame:
    replica_offsets = lengths_to_offsets(replica_counts)
    router = ShuffleRouter(int(replica_counts.sum()))

    def partition_block(
        id_is_null: np.ndarray, doc_ids: np.ndarray, bigrams: np.ndarray
    ) -> pa.RecordBatch:
        shard_ids = assign_shards(bigrams, len(replica_counts))
        replica_ids = assign_shards(doc_ids, replica_counts[shard_ids])
        return router.scatter(
            replica_offsets[shard_ids] + replica_ids, id_is_null, doc_ids, bigrams
        )

    return router.relay(doc_encoder.bundled(partition_block))


def _sum_document_losses(bundles: pa.Table) -> pa.Table:
    id_is_null, doc_ids, *sums = concat_bundles(bundles)
    order = np.lexsort([doc_ids, id_is_null])
    (id_is_null, doc_ids), sums = _sum_by_sorted_keys(
        [id_is_null[order], doc_ids[order]], [values[order] for values in sums]
    )
    return pa.table(
        [pa.array(doc_ids, mask=id_is_null > 0), *sums],
        ["doc_id", "n_tokens", "target", "background"],
    )


def _sum_by_sorted_keys(
    keys: list[np.ndarray], values: list[np.ndarray]
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the keys and summed values for each run of consecutive records with the same composite key."""
    starts = np.flatnonzero(
        np.concatenate([[True], np.any([key[1:] != key[:-1] for key in keys], axis=0)])
    )
    return [key[starts] for key in keys], [
        np.add.reduceat(column, starts) for column in values
    ]
