"""Detect and redact PII with a character-level BiLSTM-CRF combined with regex rules.

The tagger processes the full text in overlapping windows, each decoded independently. Every character takes its tag
from the window with the most context around it, and spans are extracted over the whole text, so they may cross any
number of windows. No shuffle is required.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stallwise.llm.adam import minimize
from stallwise.llm.batches import map_texts, lengths_to_offsets
from stallwise.llm.bilstm_crf import BiLstmCrf, marginals
from stallwise.llm.documents import collect_training_sample, unique_column_name
from stallwise.llm.pii_rules import match_rules, is_valid_match
from stallwise.llm.pii_variants import augment_examples
from stallwise.llm.spans import SPANS_ARROW_TYPE, SPANS_TYPE, Span, redact

# Each window has CORE characters whose tags are kept, plus MARGIN characters of context on either side.
CORE, MARGIN = 256, 32

_ASCII_SIZE = 128
_CHAR_CLASS_PREDICATES = (str.isupper, str.isalpha, str.isdecimal, str.isspace)
_WINDOW_BATCH_SIZE = 512
_CROP, _CROPS_PER_STEP = 72, 48
_DETECTION_RESULT_TYPE = f"struct<rule_spans: {SPANS_TYPE}, spans: {SPANS_TYPE}>"


@dataclass(frozen=True)
class PiiTagger:
    """BIO tagger for PII. Tag 0 is outside; tags 2k + 1 and 2k + 2 begin and continue a span of ``kinds[k]``.

    A decoded span of any length is kept if the mean CRF marginal probability of its characters being PII is at least
    ``min_confidence``. A threshold of 0 keeps every decoded span.
    """

    kinds: Sequence[str]
    network: BiLstmCrf
    min_confidence: float = 0.9

    def tag(self, texts: list[str]) -> list[list[Span]]:
        spans_per_text: list[list[Span]] = [[] for _ in texts]
        if not self.kinds or not texts:
            return spans_per_text
        symbols, offsets = _encode_texts(texts)
        windows = sliding_window_view(symbols, CORE + 2 * MARGIN)[::CORE]
        batches = np.array_split(windows, -(-len(windows) // _WINDOW_BATCH_SIZE))
        tags, confidence = map(
            np.concatenate, zip(*(self._decode(batch.T) for batch in batches))
        )
        for row in np.unique(
            np.searchsorted(offsets, np.flatnonzero(tags), "right") - 1
        ).tolist():
            text_slice = slice(offsets[row], offsets[row] + len(texts[row]))
            spans_per_text[row] = self._spans(tags[text_slice], confidence[text_slice])
        return spans_per_text

    def _decode(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tags and per-character PII probabilities of the window cores. Untagged windows score 0."""
        tags = self.network.decode(windows)
        confidence = np.zeros(tags.shape, np.float32)
        tagged_indices = np.flatnonzero(tags.any(axis=0))
        if len(tagged_indices):
            probs, _ = marginals(
                self.network.emissions(windows[:, tagged_indices]),
                self.network.transitions,
            )
            confidence[:, tagged_indices] = probs[:, 1:].sum(axis=1)
        return tags[MARGIN:-MARGIN].T.ravel(), confidence[MARGIN:-MARGIN].T.ravel()

    def _spans(self, tags: np.ndarray, confidence: np.ndarray) -> list[Span]:
        """Convert BIO tags to spans. Where windows disagree, a span may lack its begin tag; it is still accepted."""
        kind_ids = (tags + 1) // 2
        bounds = np.append(
            np.flatnonzero((tags % 2 == 1) | (np.diff(kind_ids, prepend=0) != 0)),
            len(tags),
        ).tolist()
        spans = (
            (self.kinds[kind_ids[start] - 1], start, end)
            for start, end in pairwise(bounds)
            if kind_ids[start]
        )
        return [
            (kind, start, end)
            for kind, start, end in spans
            if confidence[start:end].mean() >= self.min_confidence
        ]


def rule_spans(text: str | Column = "text") -> Column:
    """Return the spans matched by the regex rules alone. They can serve as weak labels for unannotated data."""
    return map_texts(
        lambda texts: pa.array(map(match_rules, texts.to_pylist()), SPANS_ARROW_TYPE),
        SPANS_TYPE,
        text,
    )


def train_tagger(
    labelled_df: DataFrame,
    max_documents: int = 6_000,
    max_bytes: int = 24 << 20,
    hidden: int = 8,
    steps: int = 400,
    seed: int = 0,
    with_variants: bool = False,
) -> PiiTagger:
    """Train a tagger on the ``spans`` (``kind``, ``start``, ``end``) of a sample of whole texts, with arbitrary kinds.

    The sample is limited to ``max_documents`` distinct texts and ``max_bytes``. Spans containing a null are ignored,
    and the rest are clipped to the text bounds. With no spans, the tagger predicts nothing. The default model size
    suits structured PII; names need more ``hidden`` units and ``steps``. ``with_variants`` augments the labelled
    passages with obfuscated addresses and local-format phone numbers, which the regex rules do not match.
    """
    sample = collect_training_sample(labelled_df, "spans", max_documents, max_bytes)
    examples = [
        (row["text"], _sanitize_spans(row["text"], row["spans"] or ()))
        for row in sample.to_pylist()
    ]
    if with_variants:
        examples += augment_examples(examples, Random(seed))
    return fit_tagger(
        [text for text, _ in examples],
        [spans for _, spans in examples],
        hidden,
        steps,
        seed,
    )


def fit_tagger(
    texts: list[str], labels: list[list[Span]], hidden: int, steps: int, seed: int
) -> PiiTagger:
    """Train on crops of the texts: half around spans, a quarter around symbol-balanced negatives, a quarter uniform."""
    symbols, offsets = _encode_texts(texts)
    spans = [
        (kind, MARGIN + offset + start, MARGIN + offset + end)
        for offset, text_spans in zip(offsets, labels)
        for kind, start, end in text_spans
    ]
    kinds = sorted({kind for kind, _, _ in spans})
    rng = np.random.default_rng(seed)
    network = BiLstmCrf.initial(
        _build_symbol_features(), 1 + 2 * len(kinds), hidden - 1, hidden, rng
    )
    if not spans:
        return PiiTagger(kinds, network)
    tags = np.zeros(len(symbols), np.int16)
    for kind, start, end in spans:
        tags[start] = 2 * kinds.index(kind) + 1
        tags[start + 1 : end] = tags[start] + 1
    midpoints = np.array([(start + end) // 2 for _, start, end in spans])
    negatives = _sample_negative_positions(symbols, tags == 0, rng)

    def compute_gradients(_: int) -> list[np.ndarray]:
        crops_per_pool = _CROPS_PER_STEP // 4
        centers = [
            rng.choice(pool, crops_per_pool)
            for pool in (midpoints, midpoints, negatives, len(tags))
        ]
        crop_starts = (
            np.concatenate(centers)
            - _CROP // 2
            + rng.integers(-_CROP // 5, _CROP // 5, _CROPS_PER_STEP)
        )
        indices = np.clip(crop_starts, 0, len(tags) - _CROP) + np.arange(_CROP)[:, None]
        grads = network.gradients(symbols[indices], tags[indices])
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        return [grad / max(grad_norm, _CROPS_PER_STEP) for grad in grads]

    minimize(network.weights, compute_gradients, steps, rate=0.04)
    return PiiTagger(kinds, network)


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add ``rule_spans`` (regex matches) and ``spans`` (all detections), sorted by start. Duplicate rows are kept.

    Tagger spans are added only if they overlap no regex match. The tagger cannot verify checksums, so its numbers must
    pass the same validation as regex matches, such as the Luhn check for cards. Null and empty texts have no spans.
    """

    def detect_batch(texts: pa.Array) -> pa.StructArray:
        columns = [
            pa.array(spans, SPANS_ARROW_TYPE)
            for spans in _detect_spans(texts.to_pylist(), tagger)
        ]
        return pa.StructArray.from_arrays(columns, ["rule_spans", "spans"])

    result_col = unique_column_name(docs, "found")
    columns = {name: col(result_col)[name] for name in ("rule_spans", "spans")}
    return (
        docs.withColumn(result_col, map_texts(detect_batch, _DETECTION_RESULT_TYPE))
        .withColumns(columns)
        .drop(result_col)
    )


def redact_pii(
    docs: DataFrame, tagger: PiiTagger, placeholder: str = "[PERSONAL]"
) -> DataFrame:
    """Replace the PII in each row's ``text`` with ``placeholder``. Null texts stay null."""
    return redact(docs, lambda texts: _detect_spans(texts, tagger)[1], placeholder)


def _detect_spans(
    texts: list[str], tagger: PiiTagger
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return the regex spans of each text, and its merged regex and tagger spans."""
    rule_matches = [match_rules(text) for text in texts]
    return rule_matches, list(map(_merge_spans, texts, rule_matches, tagger.tag(texts)))


def _merge_spans(text: str, matched: list[Span], tagged: Iterable[Span]) -> list[Span]:
    covered = np.zeros(len(text), bool)
    for _, start, end in matched:
        covered[start:end] = True
    non_overlapping = (
        (kind, start, end)
        for kind, start, end in tagged
        if not covered[start:end].any()
    )
    validated = [
        (kind, start, end)
        for kind, start, end in non_overlapping
        if is_valid_match(kind, text[start:end])
    ]
    return sorted(matched + validated, key=lambda span: span[1])


def _sanitize_spans(text: str, spans: Iterable[dict | None]) -> list[Span]:
    non_null = (span.values() for span in spans if span and None not in span.values())
    clipped = (
        (kind, max(start, 0), min(end, len(text))) for kind, start, end in non_null
    )
    return [(kind, start, end) for kind, start, end in clipped if start < end]


def _encode_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode the texts as one symbol array with a leading margin. Also return their offsets, excluding that margin.

    Each text is aligned to a core boundary and padded with at least a margin of newlines, so no window spans two texts.
    """
    padded_lengths = [-(-(len(text) + MARGIN) // CORE) * CORE for text in texts]
    padded = "".join(
        [
            "\n" * MARGIN,
            *(text.ljust(length, "\n") for text, length in zip(texts, padded_lengths)),
            "\n" * MARGIN,
        ]
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    symbols = code_points.astype(np.uint8)
    non_ascii = np.flatnonzero(code_points >= _ASCII_SIZE)
    symbol_lookup = np.zeros(sys.maxunicode + 1, np.uint8)
    for code_point in np.unique(code_points[non_ascii]).tolist():
        symbol_lookup[code_point] = _ASCII_SIZE + _char_class(chr(code_point))
    symbols[non_ascii] = symbol_lookup[code_points[non_ascii]]
    return symbols, lengths_to_offsets(padded_lengths)


def _char_class(character: str) -> int:
    return next(
        (
            index
            for index, predicate in enumerate(_CHAR_CLASS_PREDICATES)
            if predicate(character)
        ),
        len(_CHAR_CLASS_PREDICATES),
    )


def _build_symbol_features() -> np.ndarray:
    """Build one-hot features: identity and class (if any) for ASCII characters, class only for all others."""
    features = np.eye(_ASCII_SIZE + len(_CHAR_CLASS_PREDICATES) + 1)
    for code_point in range(_ASCII_SIZE):
        features[code_point, _ASCII_SIZE + _char_class(chr(code_point))] = _char_class(
            chr(code_point)
        ) < len(_CHAR_CLASS_PREDICATES)
    return features


def _sample_negative_positions(
    symbols: np.ndarray, is_negative: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample positions outside spans equally per symbol, so that non-PII digits and punctuation are oversampled."""
    unique_symbols = np.unique(symbols[is_negative])
    return np.concatenate(
        [
            rng.choice(np.flatnonzero((symbols == symbol) & is_negative), 200)
            for symbol in unique_symbols
        ]
    )
