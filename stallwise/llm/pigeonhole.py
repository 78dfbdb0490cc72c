"""Link all 64-bit fingerprints within a Hamming distance, using the generalised pigeonhole principle.

Split the bits into partitions with thresholds t such that the sum of (t + 1) exceeds the distance. Two fingerprints
within that distance then differ by at most t bits in some partition (Qin et al., "GPH: Similarity Search in Hamming
Space", 2018). Any such plan finds every matching pair; the statistics are only used to choose the cheapest plan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from stallwise.llm.batches import (
    lengths_to_offsets,
    segment_positions,
    slice_by_size,
    sum_matrices,
)
from stallwise.operators.components import find_local_roots
from stallwise.operators.frames import lookup_join

FINGERPRINT_BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 100

_GROUP_BITS = 8
_NUM_GROUPS = FINGERPRINT_BITS // _GROUP_BITS
_PAIR_CHUNK_SIZE = 1 << 20


@dataclass(frozen=True)
class BitPartition:
    """A set of bit positions and the maximum Hamming distance on those bits for a candidate pair."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def flips(self) -> list[int]:
        return [
            _bit_mask(bits)
            for count in range(self.threshold + 1)
            for bits in combinations(self.bits, count)
        ]


def plan_partitions(
    fingerprints: DataFrame, max_distance: int, probe_cost: float = PROBE_COST
) -> list[BitPartition]:
    """Choose partitions and thresholds from bit statistics of all the distinct values of ``fingerprint``."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be between 0 and {FINGERPRINT_BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    moments = sum_matrices(
        fingerprints, _bit_moments, ((FINGERPRINT_BITS + 1) ** 2, 1)
    ).reshape(FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1)
    groups = group_correlated_bits(moments)

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        values = np.packbits(_unpack_bits(batch)[:, groups.ravel()], axis=1)
        return np.column_stack(
            [
                np.bincount(group_values, minlength=1 << _GROUP_BITS)
                for group_values in values.T
            ]
        )

    counts = sum_matrices(
        fingerprints, compute_histograms, (1 << _GROUP_BITS, _NUM_GROUPS)
    ).T
    return allocate_thresholds(groups, counts, max_distance, probe_cost)


def group_correlated_bits(moments: np.ndarray) -> np.ndarray:
    """Greedily group bits so that correlated bits fall in the same or adjacent groups.

    ``moments`` is the co-occurrence matrix of set bits, with an extra last bit that is always set.
    """
    joint_probs = moments[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / max(
        1, moments[FINGERPRINT_BITS, FINGERPRINT_BITS]
    )
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-12
    correlation = np.abs(covariance / np.outer(stddev, stddev))
    order = [int(correlation.sum(axis=0).argmax())]
    while len(order) < FINGERPRINT_BITS:
        affinity = correlation[order[-_GROUP_BITS:]].sum(axis=0)
        affinity[order] = -1
        order.append(int(affinity.argmax()))
    return np.reshape(order, (_NUM_GROUPS, _GROUP_BITS))


def allocate_thresholds(
    groups: np.ndarray,
    counts: np.ndarray,
    max_distance: int,
    probe_cost: float = PROBE_COST,
) -> list[BitPartition]:
    """Merge adjacent groups into partitions and allocate their thresholds using dynamic programming.

    ``counts`` holds each group's histogram of values, which gives the exact distance distribution within the group.
    A partition's distribution, and hence its candidate count, is estimated by assuming its groups are independent.
    """
    total = float(counts[0].sum())
    values = np.arange(counts.shape[1])
    distance = np.bitwise_count(values[:, None] ^ values).ravel()
    distance_pmfs = [
        np.bincount(distance, np.outer(probs, probs).ravel())
        for probs in counts / max(1.0, total)
    ]

    budget = max_distance + 1
    best_plans: dict[tuple[int, int], tuple[float, list[BitPartition]]] = {
        (0, 0): (0.0, [])
    }
    for start, end in combinations(range(len(groups) + 1), 2):
        bits = tuple(groups[start:end].ravel().tolist())
        distance_cdf = np.cumsum(reduce(np.convolve, distance_pmfs[start:end]))
        for threshold in range(-1, min(budget, len(bits))):
            num_probes = total * (
                1
                + sum(
                    math.comb(len(bits), num_flips)
                    for num_flips in range(1, threshold + 1)
                )
                / 2
            )
            cost = (
                0.0
                if threshold < 0
                else probe_cost * num_probes
                + total * total / 2 * distance_cdf[threshold]
            )
            for allocated in range(budget - threshold):
                if (start, allocated) in best_plans:
                    prev_cost, plan = best_plans[start, allocated]
                    state = (end, allocated + threshold + 1)
                    if (
                        state not in best_plans
                        or prev_cost + cost <= best_plans[state][0]
                    ):
                        best_plans[state] = (
                            prev_cost + cost,
                            [*plan, BitPartition(bits, threshold)],
                        )
    return [
        partition
        for partition in best_plans[len(groups), budget][1]
        if partition.threshold >= 0
    ]


def link_fingerprints(
    fingerprints: DataFrame,
    partitions: Sequence[BitPartition],
    max_distance: int,
    tile_size: int = 2048,
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all pairs within ``max_distance``.

    Each fingerprint is indexed in one bucket per partition (as a ``resident``) and probes the buckets within the
    threshold. Skewed buckets are split into tiles of about ``tile_size`` residents and probes, so that every
    probe-resident pair is compared in one tile. Verified pairs are reduced to a spanning forest within each task.
    """
    probes = _generate_probes(fingerprints, partitions)
    bucket_keys = ["part", "bucket"]
    bucket_sizes = probes.groupBy(*bucket_keys).agg(
        count_if("resident").alias("residents"), F.count("*").alias("probes")
    )
    grid_shapes = bucket_sizes.filter("residents > 0 AND probes > 1").select(
        *bucket_keys,
        ceil(col("residents") / tile_size).alias("rows"),
        ceil(col("probes") / tile_size).alias("columns"),
    )

    def assign_tile(row: Column, column: Column, as_resident: bool) -> Column:
        return struct(
            (row * col("columns") + column).alias("tile"),
            lit(as_resident).alias("as_resident"),
        )

    row, column = (
        pmod(xxhash64("fingerprint"), col(dimension))
        for dimension in ("rows", "columns")
    )
    row_tiles = transform(
        sequence(lit(0), col("columns") - 1), lambda i: assign_tile(row, i, True)
    )
    column_tiles = transform(
        sequence(lit(0), col("rows") - 1), lambda i: assign_tile(i, column, False)
    )
    assignments = when(col("resident"), concat(row_tiles, column_tiles)).otherwise(
        column_tiles
    )
    tiles = (
        lookup_join(probes, grid_shapes, bucket_keys, "inner")
        .select(*bucket_keys, "fingerprint", inline(assignments))
        .groupBy(*bucket_keys, "tile")
        .agg(
            collect_list(when(col("as_resident"), col("fingerprint"))).alias(
                "residents"
            ),
            collect_list(when(~col("as_resident"), col("fingerprint"))).alias("probes"),
        )
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _verify_candidates(
                batch["residents"], batch["probes"], max_distance
            )

    return tiles.select("residents", "probes").mapInArrow(
        verify_batches, "node long, other long"
    )


def _generate_probes(
    fingerprints: DataFrame, partitions: Sequence[BitPartition]
) -> DataFrame:
    """Generate bucket probes. Edges are undirected, so of two different buckets only the higher probes the lower."""
    probe_structs = ", ".join(
        f"named_struct('part', {partition_id}, 'mask', {_bit_mask(partition.bits)}L, 'flip', {flip}L)"
        for partition_id, partition in enumerate(partitions)
        for flip in partition.flips
    )
    return (
        fingerprints.selectExpr("fingerprint", f"inline(array({probe_structs}))")
        .filter("((fingerprint & mask) ^ flip) <= (fingerprint & mask)")
        .selectExpr(
            "part",
            "(fingerprint & mask) ^ flip AS bucket",
            "fingerprint",
            "flip = 0 AS resident",
        )
    )


def _verify_candidates(
    residents: pa.ListArray, probes: pa.ListArray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    resident_values = residents.flatten().to_numpy()
    probe_values = probes.flatten().to_numpy()
    resident_counts = residents.value_lengths().to_numpy()
    probe_counts = probes.value_lengths().to_numpy()
    offsets = np.repeat(lengths_to_offsets(resident_counts)[:-1], probe_counts)
    pair_counts = np.repeat(resident_counts, probe_counts)
    for chunk in slice_by_size(pair_counts, _PAIR_CHUNK_SIZE):
        left = np.repeat(probe_values[chunk], pair_counts[chunk])
        right = resident_values[
            np.repeat(offsets[chunk], pair_counts[chunk])
            + segment_positions(pair_counts[chunk])
        ]
        is_match = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        ) & (left != right)
        nodes, roots = find_local_roots(left[is_match], right[is_match])
        yield pa.record_batch(
            [nodes[nodes != roots], roots[nodes != roots]], ["node", "other"]
        )


def _bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    as_bytes = batch["fingerprint"].to_numpy().astype("<i8").view(np.uint8)
    return np.unpackbits(as_bytes.reshape(-1, 8), axis=1, bitorder="little")


def _bit_moments(batch: pa.RecordBatch) -> np.ndarray:
    bits = np.column_stack([_unpack_bits(batch), np.ones(len(batch))])
    return (bits.T @ bits).astype(np.int64).reshape(-1, 1)
