"""Data augmentation for the PII tagger: obfuscated and alternative formats of the PII that the regex rules match."""

from __future__ import annotations

import random
import re
from itertools import cycle

from stallwise.llm.spans import Span

Example = tuple[str, list[Span]]

_CONTEXT_CHARS = 80
_VARIANTS_PER_SPAN = 4

# Replacements for "@" and ".", and phone number templates without a country code, where # is a digit.
_EMAIL_OBFUSCATIONS = (
    (" [at] ", " [dot] "),
    ("[at]", "[dot]"),
    (" (at) ", " (dot) "),
    ("(at)", "."),
    (" [at] ", "."),
)
_LOCAL_PHONE_FORMATS = (
    "(###) ###-####",
    "(0##) #### ####",
    "(###)###-####",
    "###-###-####",
)


def augment_examples(examples: list[Example], rng: random.Random) -> list[Example]:
    """Generate several obfuscated variants of the passage around each span."""
    passages = []
    for text, spans in examples:
        for _, start, end in spans:
            window_start, window_end = (
                max(0, start - _CONTEXT_CHARS),
                end + _CONTEXT_CHARS,
            )
            overlapping = [
                span
                for span in spans
                if span[1] < window_end and span[2] > window_start
            ]
            window_start, window_end = min(
                window_start, *(span[1] for span in overlapping)
            ), max(window_end, *(span[2] for span in overlapping))
            passages.append(
                (
                    text[window_start:window_end],
                    [
                        (kind, start - window_start, end - window_start)
                        for kind, start, end in overlapping
                    ],
                )
            )
    return [
        obfuscate_spans(*passage, rng)
        for passage in passages
        for _ in range(_VARIANTS_PER_SPAN)
    ]


def obfuscate_spans(text: str, spans: list[Span], rng: random.Random) -> Example:
    """Obfuscate email and IP addresses and convert phone numbers to local format. Return the new text and spans."""
    output = ""
    new_spans = []
    cursor = 0
    words = re.findall("[a-z]{3,12}", text)
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            output += text[cursor:start]
            variant = _generate_variant(kind, text[start:end], words, rng)
            new_spans.append((kind, len(output), len(output) + len(variant)))
            output, cursor = output + variant, end
    return output + text[cursor:], new_spans


def _generate_variant(
    kind: str, value: str, words: list[str], rng: random.Random
) -> str:
    if kind == "email":
        if words and rng.random() < 0.5:
            # A corpus has few distinct domains. Synthesise addresses from its words to avoid overfitting to them.
            name = ".".join(rng.choices(words, k=rng.randint(1, 2)))
            value = f"{name}@{rng.choice(words)}.{rng.choice(words)[:3]}"
        (local_part, separator, domain), (at, dot) = value.partition("@"), rng.choice(
            _EMAIL_OBFUSCATIONS
        )
        return local_part + (separator and at) + domain.replace(".", dot)
    if kind == "phone":
        digits = cycle(re.findall("[0-9]", value)[::-1] or "0")
        return re.sub("#", lambda _: next(digits), rng.choice(_LOCAL_PHONE_FORMATS))
    return value.replace(".", "[.]") if kind == "ip" else value
