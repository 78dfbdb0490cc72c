"""Helpers for tasks that work on Arrow batches, with memory bounded by bytes of text instead of rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)

from stallwise.operators.components import splitmix64

SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Unless the user chose a size, send tasks a few megabytes at a time; Spark's default suits short rows."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 4 * SLICE_BYTES)


def sanitize_text(column: str | Column = "text") -> Column:
    """A text column with null read as empty and invalid UTF-8 replaced."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Just ``doc_id`` and the whole ``text``, ready to be read in Arrow batches."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def estimate_shard_count(docs: DataFrame, bytes_per_shard: int, most: int) -> int:
    """How many shards the size of the texts calls for; at least one for every core."""
    size = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return min(
        most,
        max(
            math.ceil(size / bytes_per_shard),
            docs.sparkSession.sparkContext.defaultParallelism,
        ),
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges whose sizes add up to ``limit`` at most, not counting the last item of each."""
    cuts = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (slice(start, end) for start, end in pairwise([*cuts.tolist(), len(sizes)]))


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, limit)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches, small or large, into blocks of about ``limit`` bytes of ``text``."""
    held, size = [], 0
    for batch in batches:
        for rows in slice_texts(batch["text"], max(1, limit // 8)):
            held.append(batch[rows])
            size += held[-1].nbytes
            if size >= limit:
                yield pa.concat_batches(held)
                held, size = [], 0
                release_memory()
    if held:
        yield pa.concat_batches(held)
    release_memory()


def memory_releasing_arrow_udf(
    returns: str,
) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """Like ``arrow_udf``, for functions of bulky values: the memory that a batch needed is given back after it."""

    def decorate(function: Callable[..., pa.Array]) -> Callable[..., Column]:
        def over_batch(*columns: pa.Array) -> pa.Array:
            result = function(*columns)
            release_memory()
            return result

        over_batch.__name__ = function.__name__
        return arrow_udf(over_batch, returns)

    return decorate


def map_texts(
    work: Callable[[pa.Array], pa.Array], returns: str, text: str | Column = "text"
) -> Column:
    """A column computed by ``work``, which is given about a megabyte of whole texts at a time."""
    configure_arrow_batch_size(SparkSession.active())

    @memory_releasing_arrow_udf(returns)
    def over_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([work(texts[rows]) for rows in slice_texts(texts)])

    return over_texts(sanitize_text(text))


def sum_matrices(
    rows: DataFrame,
    measure: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Add up an integer matrix of fixed ``shape`` over all batches. Only the total is fetched."""
    names = [f"c{column}" for column in range(shape[1])]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = sum(map(measure, batches), np.zeros(shape, np.int64))
        used = np.flatnonzero(partial.any(axis=1))
        yield pa.record_batch([used, *partial[used].T], ["row", *names])

    partials = rows.mapInArrow(
        add_up, ", ".join(f"{name} long" for name in ("row", *names))
    )
    sums = (
        partials.groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in names))
        .toArrow()
    )
    total = np.zeros(shape, np.int64)
    total[sums["row"].to_numpy()] = np.column_stack(
        [sums[name].to_numpy() for name in names]
    )
    return total


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def assign_shards(values: np.ndarray, shards: int | np.ndarray) -> np.ndarray:
    return (splitmix64(values) >> 1).astype(np.int64) % shards


def concat_segments(pieces: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Concatenate consecutive runs of byte strings, giving one string per run."""
    runs = pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pieces
    )
    return pc.binary_join(runs, pa.scalar(b"", pieces.type))


def encode_segments(lengths: np.ndarray, items: np.ndarray, item_type: str) -> pa.Array:
    """Cut numbers into consecutive runs, giving each run as one byte string of ``item_type`` values."""
    bounds = pa.array(
        lengths_to_offsets(lengths) * np.dtype(item_type).itemsize, pa.int32()
    )
    data = pa.py_buffer(items.astype(item_type, copy=False).tobytes())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, bounds.buffers()[1], data]
    )


def decode_segments(
    strings: Sequence[bytes], item_type: str
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``split_items``: how many values each byte string holds, and all of them."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    return lengths // np.dtype(item_type).itemsize, np.frombuffer(
        b"".join(strings), item_type
    )


def release_memory() -> None:
    """Arrow's allocator and the system's, which numpy uses, keep what was freed, also while the worker lies idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
