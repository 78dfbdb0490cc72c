"""Regex pre-tokenization that matches tiktoken exactly, even if ``regex`` uses a different Unicode version."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# One character per class that belongs to it in every Unicode version, and one that will never belong to any class.
_CLASS_REPRESENTATIVES = {r"\p{L}": "é", r"\p{N}": "²", r"\s": "\t"}
_UNCLASSIFIED_CHAR = "\uffff"


class PreTokenizer:
    """Split texts by a regex pattern, using tiktoken's character classes.

    Characters that the two libraries classify differently are replaced for matching by one from tiktoken's class.
    """

    def __init__(self, pattern: str) -> None:
        self.pattern = regex.compile(pattern)
        self.stand_ins = _build_translation_table()
        code_points = np.array(sorted({*self.stand_ins, ord(_UNCLASSIFIED_CHAR)}))
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        self.disputed = f"[{''.join(f'{chr(run[0])}-{chr(run[-1])}' for run in runs)}]"

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the list of pattern matches for each text."""
        for text, needs_translation in zip(
            texts, pc.match_substring_regex(texts, self.disputed).to_pylist()
        ):
            text = text.as_py()
            if needs_translation:
                yield [
                    text[slice(*match.span())]
                    for match in self.pattern.finditer(text.translate(self.stand_ins))
                ]
            else:
                yield self.pattern.findall(text)


@cache
def _build_translation_table() -> dict[int, str]:
    """Map each code point that the two libraries classify differently to a substitute from tiktoken's class.

    Round-tripping through a byte-only encoding keeps just what its pattern matches, which reveals tiktoken's classes.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = code_points.astype("<u4").tobytes().decode("utf-32-le")
    byte_ranks = {bytes([n]): n for n in range(256)}
    regex_only, tiktoken_only = {}, {}
    for char_class, representative in _CLASS_REPRESENTATIVES.items():
        encoding = tiktoken.Encoding(
            char_class,
            pat_str=char_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        tiktoken_chars = set(encoding.decode(encoding.encode_ordinary(characters)))
        regex_chars = set(regex.findall(char_class, characters))
        regex_only |= dict.fromkeys(
            map(ord, regex_chars - tiktoken_chars), _UNCLASSIFIED_CHAR
        )
        tiktoken_only |= dict.fromkeys(
            map(ord, tiktoken_chars - regex_chars), representative
        )
    return regex_only | tiktoken_only
