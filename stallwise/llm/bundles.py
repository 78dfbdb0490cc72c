"""Pack many small records into a single row to reduce shuffle overhead.

With one row per token, Spark's row overhead is several times the size of the data. Operators that shuffle tokens
therefore pack all of a block's records that share a shuffle key into one bundle: a key and a compressed payload.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

BUNDLE_SCHEMA = "key long, payload binary"
MAX_FAN_OUT = 1024


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress integer columns. Values are split into byte planes, as bytes of equal significance compress well."""
    columns = [
        np.ascontiguousarray(column, "<i8" if column.min(initial=0) < 0 else None)
        for column in columns
    ]
    unsigned = [column.view(f"<u{column.itemsize}") for column in columns]
    shapes = [
        ((int(column.max(initial=0)).bit_length() + 7) // 8, len(column))
        for column in unsigned
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [
        compressor.compress(bytes([len(columns)]) + np.array(shapes, "<u4").tobytes())
    ]
    for column, (width, _) in zip(columns, shapes):
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T[:width]:
            chunks += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def unpack_columns(payload: bytes) -> list[np.ndarray]:
    """Decompress a ``pack_columns`` payload into 64-bit integer columns."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(payload)
    shapes = np.frombuffer(data, "<u4", 2 * data[0], 1).reshape(-1, 2)
    columns, offset = [], 1 + shapes.nbytes
    for width, length in shapes.tolist():
        column = np.zeros((length, 8), np.uint8)
        for plane in range(width):
            column[:, plane] = np.frombuffer(data, np.uint8, length, offset)
            offset += length
        columns.append(column.view("<i8").ravel())
    return columns


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over ``(key, indices)`` for each distinct key in ascending order. Keys must be non-negative."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))


def scatter(keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one bundle per key, preserving record order within each key."""
    rows = [
        {"key": key, "payload": pack_columns(*(column[idx] for column in columns))}
        for key, idx in groups(keys)
    ]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema({"key": pa.int64(), "payload": pa.binary()})
    )


def concat_bundles(bundles: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Unpack one or more bundles and concatenate their records into one array per column."""
    return [
        np.concatenate(chunks)
        for chunks in zip(
            *(unpack_columns(payload.as_py()) for payload in bundles["payload"])
        )
    ]


class ShuffleRouter:
    """Route bundles to ``keys`` destinations, numbered from 0.

    The numbers of blocks and destinations both grow with the corpus, so one row per pair would scale quadratically.
    Above ``MAX_FAN_OUT`` destinations, the shuffle runs in two stages: blocks bundle their records by key range, then
    a relay stage combines the bundles of many blocks and splits each range by destination key.
    """

    def __init__(self, keys: int) -> None:
        self.stride = math.isqrt(keys) if keys > MAX_FAN_OUT else 1

    def scatter(self, keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into bundles, which must pass through ``relay`` to get their destination keys."""
        return (
            scatter(*np.divmod(keys, self.stride), *columns)
            if self.stride > 1
            else scatter(keys, *columns)
        )

    def relay(self, bundles: DataFrame) -> DataFrame:
        """Split key-range bundles by destination key, or return them unchanged for a single-stage shuffle.

        Each range is salted into as many groups as it has keys, so a group is about the size of one destination.
        """

        def split_range(range_bundles: pa.Table) -> pa.Table:
            key_offsets, *columns = concat_bundles(range_bundles)
            return pa.table(
                scatter(
                    range_bundles["key"][0].as_py() * self.stride + key_offsets,
                    *columns,
                )
            )

        if self.stride == 1:
            return bundles
        salted = bundles.selectExpr(
            "key", "payload", f"pmod(xxhash64(payload), {self.stride}) AS relay"
        )
        return salted.groupBy("key", "relay").applyInArrow(split_range, BUNDLE_SCHEMA)
