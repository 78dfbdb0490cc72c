"""Word-level encoding of the same bytes with a byte-level BPE tokenizer (A) and a SentencePiece tokenizer (B).

Neither tokenizer produces a token that spans a non-whitespace character and the following space. Splitting at those
spaces therefore gives the same tokens as encoding the whole text, and repeated words only need to be encoded once.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stallwise.llm.batches import concat_segments, lengths_to_offsets, slice_texts
from stallwise.llm.vocabularies import read_model, read_vocabulary

_SPACE_MARK = "▁"
# Characters classed as whitespace in any Unicode version, plus the SentencePiece space marker.
_WHITESPACE_BYTES = [
    char.encode()
    for char in (*filter(str.isspace, map(chr, range(0x3001))), "\u180e", _SPACE_MARK)
]
_CHUNK_BYTES = 1 << 17
_WORDS_PER_CALL = 32


class WordTokens(NamedTuple):
    """Flattened token ``ids`` for a sequence of words, with per-word token ``counts``."""

    counts: np.ndarray
    ids: np.ndarray


@dataclass(frozen=True)
class TokenizerPair:
    """The file contents and token-id-to-bytes lookup tables of both tokenizers."""

    a_file: str
    b_file: bytes
    a_bytes: pa.Array
    b_bytes: pa.Array

    @classmethod
    def read(cls, spark: SparkSession, a_path: str, b_path: str) -> TokenizerPair:
        """Load a tokenizers JSON file and a SentencePiece model. Raises ValueError if a token can span two words."""
        a_file = read_vocabulary(spark, a_path)
        b_file = read_model(spark, b_path)
        processor = SentencePieceProcessor(model_proto=b_file)
        return cls(
            a_file,
            b_file,
            _decode_byte_level_vocab(json.loads(a_file)),
            _decode_sentencepiece_vocab(processor),
        )

    def encode(self, words: pa.Array) -> tuple[WordTokens, WordTokens]:
        """Encode words from ``split_words``. Words that do not round-trip through B get no tokens in either output."""
        encoded_chunks = [
            self._encode_some(words[chunk_slice])
            for chunk_slice in slice_texts(words, _CHUNK_BYTES)
        ]
        empty = WordTokens(np.empty(0, np.int64), np.empty(0, np.int32))
        a, b = (
            WordTokens(
                *map(
                    np.concatenate, zip(empty, *(chunk[i] for chunk in encoded_chunks))
                )
            )
            for i in (0, 1)
        )
        return a, b

    @cached_property
    def _a(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.a_file)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.b_file)

    def _encode_some(self, words: pa.Array) -> tuple[WordTokens, WordTokens]:
        a = self._encode_a(words)
        b = self._encode_b(words)
        is_lossless = pc.equal(
            concat_segments(self.b_bytes.take(b.ids), b.counts), words
        ).to_numpy(zero_copy_only=False)
        return tuple(
            WordTokens(
                tokens.counts * is_lossless,
                tokens.ids[np.repeat(is_lossless, tokens.counts)],
            )
            for tokens in (a, b)
        )

    def _encode_a(self, words: pa.Array) -> WordTokens:
        """Encode words with A, concatenating them in batches to amortise per-call overhead.

        A is lossless, so word boundaries can be recovered from the tokens' byte lengths.
        """
        data, offsets = _bytes_and_offsets(words)
        is_batch_end = _ends_with_whitespace(data, offsets[1:]) | (
            np.arange(len(words)) % _WORDS_PER_CALL == 0
        )
        is_batch_end[-1] = True
        batch_texts = (
            concat_segments(words, np.diff(np.flatnonzero(is_batch_end), prepend=-1))
            .cast(pa.string())
            .to_pylist()
        )
        ids = _flatten(
            self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in batch_texts
        )
        token_offsets = lengths_to_offsets(
            pc.binary_length(self.a_bytes).to_numpy()[ids]
        )
        return WordTokens(np.diff(np.searchsorted(token_offsets, offsets)), ids)

    def _encode_b(self, words: pa.Array) -> WordTokens:
        """Encode words with B, stripping the leading space because SentencePiece adds its own."""
        encoded = self._b.encode(
            [word[1:] for word in words.cast(pa.string()).to_pylist()], num_threads=1
        )
        return WordTokens(np.fromiter(map(len, encoded), np.int64), _flatten(encoded))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix each non-empty text with a space and split it into words.

    Return the words as bytes, including their leading space, and the word count per text.
    """
    prefixed = pc.binary_join_element_wise(
        pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
    ).cast(pa.binary())
    data, text_offsets = _bytes_and_offsets(prefixed)
    is_boundary = np.append(data == ord(" "), True)
    space_offsets = np.flatnonzero(is_boundary)
    is_boundary[space_offsets[_ends_with_whitespace(data, space_offsets)]] = False
    # B emits no token for a single space, so keep a trailing space attached to the previous word.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return words, np.diff(np.searchsorted(word_offsets, text_offsets))


def _bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = concat_segments(strings, np.array([len(strings)]))[0].as_buffer()
    return np.frombuffer(data, np.uint8), lengths_to_offsets(
        pc.binary_length(strings).to_numpy()
    )


def _ends_with_whitespace(data: np.ndarray, end_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets that immediately follow a UTF-8 whitespace character."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    suffix = np.zeros(len(end_offsets), np.int32)
    is_whitespace = np.zeros(len(end_offsets), bool)
    for width in (1, 2, 3):
        suffix |= padded[3 - width :][end_offsets].astype(np.int32) << 8 * (width - 1)
        is_whitespace |= np.isin(
            suffix,
            [int.from_bytes(char) for char in _WHITESPACE_BYTES if len(char) == width],
        )
    return is_whitespace


def _flatten(lists: Iterable[Sequence[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int32)


def _decode_byte_level_vocab(config: dict) -> pa.Array:
    """Return the raw bytes of each token, indexed by token id.

    The vocabulary stores printable bytes as themselves and maps all other bytes to characters starting at U+0100.
    """
    printable = [
        *range(ord("!"), ord("~") + 1),
        *range(ord("¡"), ord("¬") + 1),
        *range(ord("®"), ord("ÿ") + 1),
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    vocabulary = config["model"]["vocab"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("ByteLevel", True)
        or not all(token["special"] for token in config["added_tokens"])
        or not char_to_byte.keys() <= vocabulary.keys()
    ):
        raise ValueError(
            "Tokenizer A must be a plain byte-level one, with every byte in its vocabulary"
        )
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, entry))
        for entry, token_id in vocabulary.items()
    }
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        pa.binary(),
    )


def _decode_sentencepiece_vocab(processor: SentencePieceProcessor) -> pa.Array:
    token_bytes = []
    for token_id, piece in enumerate(
        processor.id_to_piece(list(range(processor.get_piece_size())))
    ):
        if _SPACE_MARK in piece.lstrip(_SPACE_MARK):
            raise ValueError(f"The piece {piece!r} of tokenizer B spans two words")
        piece_bytes = piece.replace(_SPACE_MARK, " ").encode()
        token_bytes.append(
            bytes.fromhex(piece[3:-1]) if processor.is_byte(token_id) else piece_bytes
        )
    return pa.array(token_bytes, pa.binary())
