"""Quality filtering with built-in Spark functions only.

Heuristic rules reject texts that are too short or repetitive. The rest are scored by the log-likelihood ratio of
their hashed unigrams and bigrams under multinomial models of trusted text and of the raw corpus (Xie et al., "Data
Selection for Language Models via Importance Resampling", 2023). Counting shuffles one row per bucket per task;
scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    count,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from stallwise.llm.batches import sanitize_text

MAX_BUCKETS = 1 << 18
MICRONATS_PER_NAT = 1_000_000

# Java regexes treat only ASCII whitespace as whitespace.
_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# List characters individually: Java matches those with a single lookup, but tests character ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
# Punctuation runs are separate tokens, so markup is counted the same way regardless of the adjacent word.
_TOKEN_PATTERN = rf"[^{_SEPARATORS}]+|\p{{Punct}}+"


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, buckets: int = 1 << 14, smoothing: float = 0.02
) -> list[int]:
    """Return log(trusted probability / raw probability) per hash bucket in micronats, fitted on all input texts.

    The trusted distribution is smoothed towards the raw one by interpolation with weight ``smoothing``, which
    bounds the penalty for any n-gram, and by one pseudo-count per bucket. All log ratios are therefore 0 when
    there is no trusted text. Buckets absent from the raw corpus also get 0. Using integers makes scores
    independent of summation order.
    """
    if not 0 < buckets <= MAX_BUCKETS:
        raise ValueError(f"buckets must be between 1 and {MAX_BUCKETS}")
    counts = _count_buckets(raw, buckets, "raw").join(
        _count_buckets(trusted, buckets, "trusted"), "bucket", "full"
    )
    all_buckets = Window.partitionBy()
    raw_prob = try_divide("raw", F.sum("raw").over(all_buckets))
    trusted_prob = (col("trusted") + buckets * raw_prob) / (
        F.sum("trusted").over(all_buckets) + buckets
    )
    ratio = smoothing + (1 - smoothing) * try_divide(trusted_prob, raw_prob)
    fitted = dict(
        counts.fillna(0)
        .select("bucket", F.round(log(ratio) * MICRONATS_PER_NAT).cast("long"))
        .collect()
    )
    return [fitted.get(bucket) or 0 for bucket in range(buckets)]


def evaluate_quality(
    docs: DataFrame,
    log_ratios: Sequence[int],
    threshold: float = -0.25,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return ``doc_id``, quality metrics and the filter result for every input row, including duplicates.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words (split on ASCII whitespace), their code points,
      and characters typical of markup.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a three-word window that occurs more than once.
    - ``base_failed``: the text has fewer than ``min_words`` words (null text has none) or too many repeated words.
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams, in nats; 0 if it has none.
    - ``kept``: the text passes the rules and ``log_ratio`` is greater than or equal to ``threshold``.
    """
    text, words = col("text"), col("words")
    # Split and sort in separate projections so they use codegen; inside a lambda they would be interpreted.
    tokenized = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .withColumns(
            {
                "words": regexp_extract_all(text, lit(_WORD_PATTERN), 0),
                "tokens": _tokenize(text),
            }
        )
        .withColumn("windows", _sorted_window_hashes(words))
    )
    metrics = struct(
        size(words).cast("long").alias("n_words"),
        length(array_join(words, "")).cast("long").alias("word_chars"),
        regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
        _count_repeated_words(words, col("windows"))
        .cast("long")
        .alias("n_repeat_words"),
        _mean_log_ratio(col("tokens"), log_ratios).alias("log_ratio"),
    )
    # The generator stops downstream filters and projections from recomputing the metrics on every reference.
    metrics_df = tokenized.select("doc_id", inline(array(metrics)))
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return metrics_df.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= threshold)}
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), body)[0]


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _ngram_buckets(
    token: Column, next_token: Column, buckets: int
) -> tuple[Column, Column]:
    """Return the unigram and bigram hash buckets for a token. ``next_token`` is null for the last token."""
    return pmod(F.hash(token), buckets), pmod(
        F.hash(token, lit(0), next_token), buckets
    )


def _count_buckets(docs: DataFrame, buckets: int, name: str) -> DataFrame:
    tokenized = docs.select(_tokenize(sanitize_text()).alias("tokens"))
    tokens = tokenized.select(
        "tokens", posexplode_outer("tokens").alias("at", "token")
    ).filter("token IS NOT NULL")
    ngrams = _ngram_buckets(col("token"), get("tokens", col("at") + 1), buckets)
    return (
        tokens.select(stack(lit(2), *ngrams).alias("bucket"))
        .groupBy("bucket")
        .agg(count("*").alias(name))
    )


def _mean_log_ratio(tokens: Column, log_ratios: Sequence[int]) -> Column:
    lookup_table = split(lit(",".join(map(str, log_ratios))), ",").cast("array<long>")

    def score_token(token: Column, next_token: Column) -> Column:
        unigram, bigram = _ngram_buckets(token, next_token, len(log_ratios))
        return get(lookup_table, unigram) + get(lookup_table, bigram)

    total = aggregate(
        _zip_with_next(tokens, score_token),
        lit(0).cast("long"),
        lambda acc, ratio: acc + ratio,
    )
    return total / (2.0 * MICRONATS_PER_NAT * greatest(size(tokens), lit(1)))


def _zip_with_next(
    items: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each item with the next one, and the last with null."""
    return zip_with(items, F.slice(items, 2, size(items)), combine)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return _let(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _sorted_window_hashes(words: Column) -> Column:
    """Return a sorted array with one long per three-word window: hash in the high 32 bits, position in the low 32."""

    def hash_window(word: Column, pos: Column) -> Column:
        return (
            shiftleft(
                F.hash(word, get(words, pos + 1), get(words, pos + 2)).cast("long"), 32
            )
            + pos
        )

    return sort_array(transform(words, hash_window))


def _count_repeated_words(words: Column, windows: Column) -> Column:
    """Count the words covered by repeated three-word windows.

    ``windows`` is sorted, so equal hashes are adjacent and n words take O(n log n) time. Only windows with a duplicate
    hash are compared as text. The last two windows are truncated, so they never match another.
    """

    def pair_if_same_hash(left: Column, right: Column) -> Column:
        return when(
            shiftright(left.bitwiseXOR(right), 32) == 0, array(left, right)
        ).otherwise(array())

    def decode_window(candidate: Column) -> Column:
        pos = candidate.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            array_join(F.slice(words, pos + 1, 3), " ").alias("words"), pos.alias("at")
        )

    def covered_positions(starts: Column) -> Column:
        return concat(
            starts,
            transform(starts, lambda pos: pos + 1),
            transform(starts, lambda pos: pos + 2),
        )

    candidates = array_distinct(flatten(_zip_with_next(windows, pair_if_same_hash)))
    repeated = _filter_duplicate_keys(
        transform(candidates, decode_window), lambda window: window["words"]
    )
    return size(array_distinct(_let(repeated["at"], covered_positions)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The items' natural sort order must be by key."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: key(x).isin(
                [key(get(ordered, i + offset)) for offset in (-1, 1)]
            ),
        )

    return _let(sort_array(items), keep_duplicates)
