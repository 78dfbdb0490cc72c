"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. The following conventions apply to all operators,
in addition to those in each operator's docstring:

- Null text is treated as an empty string. Texts are never truncated.
- Empty input returns an empty result with the usual schema.
- Extra columns never affect the result. Where they are passed through, a result column overwrites any input column
  of the same name.
- Offsets are measured in code points of the original text, and end offsets are exclusive.
"""
