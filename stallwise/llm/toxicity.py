"""Toxic span tagging with a linear-chain conditional random field (CRF).

``train_tagger`` trains on token-level labels. When only document-level labels are available, ``train_from_documents``
first infers token labels from them. The model is small, so ``tag_toxicity`` runs without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from stallwise.llm.adam import minimize
from stallwise.llm.batches import (
    map_texts,
    lengths_to_offsets,
    segment_positions,
    release_memory,
    slice_by_size,
)
from stallwise.llm.binary_crf import forward_backward
from stallwise.llm.documents import (
    filter_by_ids,
    sample_by_hash,
    collect_training_sample,
    unique_column_name,
)
from stallwise.llm.spans import SPANS_ARROW_TYPE, SPANS_TYPE, Span
from stallwise.operators.components import splitmix64
from stallwise.session import run_concurrently

# Slice bounds of the prefixes and suffix used as features in addition to the full word.
_AFFIX_SLICES = ((0, 4), (0, 5), (0, 6), (-4, None))
# Marginals below this threshold are not accumulated; otherwise length alone would make a document score as toxic.
_NOISE_FLOOR = 0.1
_TOKENS_PER_STEP = 40_000
_MIN_SUPPORT = 3
_SHINGLE_WEIGHTS = splitmix64(np.arange(1, 6))


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened alphanumeric tokens of a batch of texts, dictionary-encoded against the distinct lowercase ``words``."""

    as_written: pa.Array
    words: pa.Array
    word_at: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        token_lists = pc.split_pattern_regex(texts, r"[^\pL\pM\pN]+")
        is_non_empty = pc.not_equal(token_lists.flatten(), "")
        tokens = token_lists.flatten().filter(is_non_empty)
        encoded = pc.utf8_lower(tokens).dictionary_encode()
        lengths = np.bincount(
            pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy(),
            minlength=len(texts),
        )
        return cls(tokens, encoded.dictionary, encoded.indices.to_numpy(), lengths)

    @property
    def opens(self) -> np.ndarray:
        return segment_positions(self.lengths) == 0

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def spellings(self) -> list[pa.Array]:
        """Return one array per lexical feature (the word and each affix), with a value for every distinct word."""
        return [
            self.words,
            *(pc.utf8_slice_codeunits(self.words, *affix) for affix in _AFFIX_SLICES),
        ]

    def templates(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield each feature template's values and per-token value indices, using -1 for a missing neighbour."""
        yield from ((values, self.word_at) for values in self.spellings())
        is_text_start = self.opens
        yield self.words, np.where(is_text_start, -1, np.roll(self.word_at, 1))
        yield self.words, np.roll(np.where(is_text_start, -1, self.word_at), -1)


@dataclass(frozen=True)
class ToxicityTagger:
    """The parameters of a CRF toxicity tagger.

    ``features`` holds the values seen on toxic tokens for each template. ``weights`` holds their weights, with index 0
    fixed at zero for all other values.

    ``pooling`` holds the coefficients that map a text's marginals to its toxicity log-odds. They apply to the log-odds
    that any token is toxic, the log of the expected toxic token count, the log of the text length, and an intercept.
    """

    features: list[pa.Array]
    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray
    pooling: tuple[float, ...] = (1.0, 0.0, 0.0, 0.0)

    def feature_ids(self, tokens: TokenizedTexts) -> np.ndarray:
        offsets = 1 + lengths_to_offsets(
            [len(vocabulary) for vocabulary in self.features]
        )
        ids = np.empty((len(self.features), len(tokens.word_at)), np.int32)
        for row, (values, indices), vocabulary, offset in zip(
            ids, tokens.templates(), self.features, offsets
        ):
            row[:] = np.append(
                pc.add(pc.index_in(values, vocabulary), offset).fill_null(0).to_numpy(),
                0,
            )[indices]
        return ids

    def infer(
        self, feature_ids: np.ndarray, is_text_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return forward_backward(
            self.weights[feature_ids].sum(axis=0) + self.bias,
            is_text_start,
            self.transitions,
        )

    def marginals(self, tokens: TokenizedTexts) -> np.ndarray:
        return self.infer(self.feature_ids(tokens), tokens.opens)[0]


def train_tagger(
    tokens: TokenizedTexts, is_toxic: np.ndarray, steps: int = 300, l2: float = 0.1
) -> ToxicityTagger:
    """Train the CRF by L2-regularised maximum likelihood. If no token is labelled toxic, the model tags nothing."""
    features = [
        values.take(indices[is_toxic & (indices >= 0)]).unique()
        for values, indices in tokens.templates()
    ]
    prior = np.log((is_toxic.sum() + 1e-3) / ((~is_toxic).sum() + 1))
    tagger = ToxicityTagger(
        features,
        np.zeros(1 + sum(map(len, features))),
        np.array([prior]),
        np.zeros((2, 2)),
    )
    if not is_toxic.any():
        return tagger
    feature_ids = tagger.feature_ids(tokens)
    is_text_start = tokens.opens
    offsets = lengths_to_offsets(tokens.lengths)
    batches = [
        slice(offsets[doc_slice.start], offsets[doc_slice.stop])
        for doc_slice in slice_by_size(tokens.lengths, _TOKENS_PER_STEP)
    ]

    def compute_gradients(step: int) -> list[np.ndarray]:
        batch = batches[step % len(batches)]
        labels = is_toxic[batch]
        ids = feature_ids[:, batch]
        marginals, expected_transitions = tagger.infer(ids, is_text_start[batch])
        observed_transitions = np.bincount(
            (2 * labels[:-1] + labels[1:])[~is_text_start[batch][1:]], minlength=4
        ).reshape(2, 2)
        weight_gradients = np.bincount(
            ids.ravel(), np.tile(marginals - labels, len(ids)), len(tagger.weights)
        )
        weight_gradients[0] = 0
        penalty = l2 / len(batches)
        return [
            weight_gradients + penalty * tagger.weights,
            (marginals - labels).sum(keepdims=True),
            expected_transitions - observed_transitions + penalty * tagger.transitions,
        ]

    minimize(
        [tagger.weights, tagger.bias, tagger.transitions],
        compute_gradients,
        max(steps, 2 * len(batches)),
        rate=0.15,
    )
    return tagger


def infer_token_labels(
    tokens: TokenizedTexts, is_toxic_text: np.ndarray, min_lift: float = 20.0
) -> np.ndarray:
    """Infer token labels from text labels: in toxic texts, flag tokens whose word or affix is a toxicity marker.

    Each word is counted once per text. A marker is at least ``min_lift`` times as common in toxic texts as in clean
    ones, and statistically significant after correcting for the number of features that are at least as frequent. The
    search is repeated on the toxic texts that contain no marker yet, to detect rarer kinds of abuse.
    """
    token_text_ids = tokens.owners
    is_marker_word = np.zeros(len(tokens.words), bool)
    text_ids, word_ids = np.divmod(
        pc.unique(token_text_ids * len(is_marker_word) + tokens.word_at).to_numpy(),
        len(is_marker_word),
    )
    feature_mappings = [
        values.dictionary_encode().indices.to_numpy() for values in tokens.spellings()
    ]

    is_unexplained, clean_size = is_toxic_text, tokens.lengths[~is_toxic_text].sum()
    while (
        clean_size
        and is_unexplained.sum() >= _MIN_SUPPORT
        and (toxic_size := tokens.lengths[is_unexplained].sum())
    ):
        for word_to_feature in feature_mappings:
            toxic_counts, clean_counts = (
                np.bincount(word_to_feature[word_ids], mask[text_ids])
                for mask in (is_unexplained, ~is_toxic_text)
            )
            is_marker_word |= _is_marker(
                toxic_counts,
                clean_counts,
                toxic_size / (toxic_size + clean_size),
                min_lift,
            )[word_to_feature]
        has_marker = is_unexplained & (
            np.bincount(
                token_text_ids, is_marker_word[tokens.word_at], len(is_unexplained)
            )
            > 0
        )
        is_unexplained = is_unexplained & ~has_marker & has_marker.any()
    return is_marker_word[tokens.word_at] & is_toxic_text[token_text_ids]


def calibrate(
    tagger: ToxicityTagger, tokens: TokenizedTexts, is_toxic_text: np.ndarray
) -> ToxicityTagger:
    """Fit the pooling coefficients to text labels by logistic regression, regularised towards their current values."""
    features = _pooling_features(tokens, tagger.marginals(tokens))
    pooling = np.array(tagger.pooling)

    def compute_gradients(_: int) -> list[np.ndarray]:
        return [
            (_sigmoid(features @ pooling) - is_toxic_text) @ features
            + pooling
            - tagger.pooling
        ]

    minimize([pooling], compute_gradients, steps=500, rate=0.05)
    return replace(tagger, pooling=tuple(pooling))


def train_from_documents(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_per_class: int = 2_500,
    max_bytes_per_class: int = 16 << 20,
) -> ToxicityTagger:
    """Train a tagger on a sample of the documents labelled in ``labels_df`` (``doc_id``, ``toxic`` 0 or 1).

    Each class is limited to ``max_per_class`` complete texts and ``max_bytes_per_class`` bytes. Exact and near
    duplicates are removed from the sample. Null labels are ignored; a text with both labels is treated as toxic.
    """

    def sample_class(label: int) -> pa.Table:
        ids_df = labels_df.filter(col("toxic") == label).select(
            "doc_id", xxhash64("doc_id").alias("draw")
        )
        sampled_df = filter_by_ids(
            docs_df.select("doc_id", "text"), sample_by_hash(ids_df, max_per_class)
        )
        return collect_training_sample(
            sampled_df.withColumn("toxic", lit(label > 0)),
            "toxic",
            max_per_class,
            max_bytes_per_class,
        )

    sample = pa.concat_tables(
        run_concurrently(
            docs_df.sparkSession, [lambda: sample_class(1), lambda: sample_class(0)]
        )
    )
    is_novel = _novel_text_mask(TokenizedTexts.of(sample["text"].combine_chunks()))
    sample = sample.take(np.random.default_rng(0).permutation(np.flatnonzero(is_novel)))
    tokens = TokenizedTexts.of(sample["text"].combine_chunks())
    is_toxic_text = sample["toxic"].to_numpy()
    release_memory()
    token_labels = infer_token_labels(tokens, is_toxic_text)
    release_memory()
    tagger = train_tagger(tokens, token_labels)
    return calibrate(tagger, tokens, is_toxic_text) if token_labels.any() else tagger


def tag_toxicity(docs_df: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and ``toxic_spans`` to every row, including duplicates.

    ``toxicity`` pools the marginals of all the text's tokens. Spans are runs of tokens with a marginal of at least
    0.5. Texts with no tokens, including nulls, score 0.
    """
    result_col = unique_column_name(docs_df, "verdict")
    result_expr = map_texts(
        lambda texts: _score_texts(texts, tagger),
        f"struct<toxicity: double, toxic_spans: {SPANS_TYPE}>",
    )
    columns = {name: col(result_col)[name] for name in ("toxicity", "toxic_spans")}
    return (
        docs_df.withColumn(result_col, result_expr)
        .withColumns(columns)
        .drop(result_col)
    )


def _is_marker(
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    toxic_share: float,
    min_lift: float,
) -> np.ndarray:
    total_counts = (toxic_counts + clean_counts).astype(np.int64)
    log_likelihood_ratio = sum(
        observed
        * np.log(
            np.maximum(observed, 1) / (np.maximum(total_counts, 1) * expected_share)
        )
        for observed, expected_share in (
            (toxic_counts, toxic_share),
            (clean_counts, 1 - toxic_share),
        )
    )
    num_comparisons = np.cumsum(np.bincount(total_counts)[::-1])[::-1][total_counts]
    meets_min_lift = toxic_counts / toxic_share >= min_lift * clean_counts / (
        1 - toxic_share
    )
    return (
        meets_min_lift
        & (toxic_counts >= _MIN_SUPPORT)
        & (log_likelihood_ratio >= np.log(10 * num_comparisons))
    )


def _pooling_features(tokens: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
    """Return the feature matrix for ``ToxicityTagger.pooling``, with one row per text."""
    token_text_ids = tokens.owners
    num_texts = len(tokens.lengths)
    thresholded = marginals * (marginals >= _NOISE_FLOOR)
    max_marginal = np.zeros(num_texts)
    all_clean_prob = np.ones(num_texts)
    np.maximum.at(max_marginal, token_text_ids, marginals)
    np.multiply.at(all_clean_prob, token_text_ids, 1 - thresholded)
    toxic_prob = np.clip(np.maximum(max_marginal, 1 - all_clean_prob), 1e-9, 1 - 1e-9)
    expected_count = np.bincount(token_text_ids, thresholded, num_texts)
    return np.column_stack(
        [
            np.log(toxic_prob / (1 - toxic_prob)),
            np.log1p(expected_count),
            np.log1p(tokens.lengths),
            [1] * num_texts,
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _score_texts(texts: pa.Array, tagger: ToxicityTagger) -> pa.StructArray:
    tokens = TokenizedTexts.of(texts)
    marginals = tagger.marginals(tokens)
    offsets = lengths_to_offsets(tokens.lengths)
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for row in np.unique(tokens.owners[marginals >= 0.5]).tolist():
        token_slice = slice(offsets[row], offsets[row + 1])
        spans[row] = _extract_toxic_spans(
            texts[row].as_py(),
            tokens.as_written[token_slice].to_pylist(),
            (marginals[token_slice] >= 0.5).tolist(),
        )
    scores = (
        _sigmoid(_pooling_features(tokens, marginals) @ tagger.pooling)
        * (tokens.lengths > 0)
    ).round(12)
    return pa.StructArray.from_arrays(
        [scores, pa.array(spans, SPANS_ARROW_TYPE)], ["toxicity", "toxic_spans"]
    )


def _extract_toxic_spans(
    text: str, tokens: list[str], token_labels: list[bool]
) -> list[Span]:
    spans, end, in_span = [], 0, False
    for token, is_toxic in zip(tokens, token_labels):
        start = text.index(token, end)
        end = start + len(token)
        if is_toxic:
            spans.append(("toxic", spans.pop()[1] if in_span else start, end))
        in_span = is_toxic
    return spans


def _novel_text_mask(tokens: TokenizedTexts, sketch_size: int = 8) -> np.ndarray:
    """Return a mask of texts that share less than half of their bottom-k five-word shingle hashes with earlier texts.

    Without this deduplication, many variants of one toxic text would make each of its words look like a marker.
    """
    seen_hashes, is_novel = set(), []
    for word_ids in np.split(tokens.word_at, lengths_to_offsets(tokens.lengths)[1:])[
        :-1
    ]:
        shingles = (
            np.convolve(splitmix64(word_ids + 1), _SHINGLE_WEIGHTS)
            if len(word_ids)
            else word_ids
        )
        sketch = set(np.sort(shingles)[:sketch_size].tolist())
        is_novel.append(2 * len(sketch & seen_hashes) < len(sketch))
        seen_hashes |= sketch
    return np.array(is_novel, bool)
