"""Hamming distance self-join on 64-bit fingerprints, using the general pigeonhole principle.

Split the bits into m partitions and assign thresholds that sum to ``distance - m + 1``, where -1
skips a partition. Two fingerprints within the distance are then within the threshold on at least
one partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Any such allocation
gives exact results, so thresholds are chosen per fingerprint to minimize the estimated number of
candidates. This avoids probing partitions where the fingerprint's signature is a hot key, and
grouping correlated bits confines that skew to a few partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import sum_count_vectors
from tripmart.session import split_skewed_joins

BITS = 64
# Candidate counts are estimated from exact histograms over slices of at most this many bits.
SLICE_BITS = 12

Partition = Sequence[int]
# For each slice of a partition: its bit positions, and fingerprint counts by [distance, value].
Neighbourhoods = list[tuple[Partition, np.ndarray]]


def find_close_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return pairs ``a`` > ``b`` of distinct ``fingerprint`` values within ``max_distance``.

    The result may contain duplicate pairs. The input is scanned several times, so it should be
    materialized.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1}")
    spark = fingerprints.sparkSession
    split_skewed_joins(spark)
    values = fingerprints.select("fingerprint")
    total, cooccurrence = _compute_bit_statistics(values)
    partitions = partition_bits_by_correlation(
        total, cooccurrence, _partition_count(total, max_distance)
    )
    neighbourhoods = spark.sparkContext.broadcast(
        _compute_neighbourhoods(values, partitions, max_distance)
    )

    def generate_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = batch.column(0).to_numpy()
            costs = np.stack(
                [_costs(queries, slices, total) for slices in neighbourhoods.value]
            )
            yield from _generate_probes(queries, partitions, allocate_thresholds(costs))

    probes = values.mapInArrow(
        generate_probe_batches, "part int, signature long, a long"
    )
    signatures = (
        F.col("b").bitwiseAND(F.lit(_bitmask(bits)).cast("long")) for bits in partitions
    )
    index = values.toDF("b").select(
        "b", F.posexplode(F.array(*signatures)).alias("part", "signature")
    )
    within_distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    candidates = probes.join(index, ["part", "signature"])
    return candidates.where((F.col("a") > F.col("b")) & within_distance).select(
        "a", "b"
    )


def partition_bits_by_correlation(
    total: int, cooccurrence: np.ndarray, num_partitions: int
) -> list[list[int]]:
    """Split the bits evenly, greedily adding to each partition the bit most correlated with it.

    ``cooccurrence[i, j]`` is the number of fingerprints, out of ``total``, with bits i and j both
    set. The correlation is computed on signs, without centring, so constant bits are grouped.
    """
    set_counts = np.diag(cooccurrence)
    mismatches = set_counts[:, None] + set_counts[None, :] - 2 * cooccurrence
    affinity = np.abs(1 - 2 * mismatches / max(total, 1)) - np.eye(BITS)
    unassigned, partitions = list(range(BITS)), []
    for remaining in range(num_partitions, 0, -1):
        size, bits = len(unassigned) // remaining, []
        while len(bits) < size:
            scores = affinity[np.ix_(unassigned, bits or unassigned)].sum(axis=1)
            bits.append(unassigned.pop(int(scores.argmax())))
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost exact thresholds per partition and fingerprint by dynamic programming.

    ``costs[p, t + 1, f]`` is the cost of threshold t on partition p for fingerprint f, with t from
    -1 to the distance. The values t + 1 must sum to the distance plus one across partitions.
    """
    num_partitions, num_levels, batch_size = costs.shape
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        options = [
            part_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_levels)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    allocations, budget = np.empty((num_partitions, batch_size), np.int64), np.full(
        batch_size, num_levels - 1
    )
    for part in range(num_partitions - 1, 0, -1):
        allocations[part] = choices[part - 1][budget, np.arange(batch_size)]
        budget -= allocations[part]
    allocations[0] = budget
    return allocations - 1


def _partition_count(total: int, max_distance: int) -> int:
    """Aim for about log2(total) bits per partition, so that few fingerprints share a signature."""
    return min(max_distance + 1, max(2, round(BITS / log2(max(total, 4)))))


def _compute_bit_statistics(values: DataFrame) -> tuple[int, np.ndarray]:
    def count_cooccurrences(fingerprints: pa.Array) -> np.ndarray:
        bits = (fingerprints.to_numpy()[:, None] >> np.arange(BITS) & 1).astype(
            np.float64
        )
        return np.append(bits.T @ bits, len(bits)).astype(np.int64)

    sums = sum_count_vectors(values, count_cooccurrences, BITS * BITS + 1)
    return int(sums[-1]), sums[:-1].reshape(BITS, BITS)


def _compute_neighbourhoods(
    values: DataFrame, partitions: list[list[int]], max_distance: int
) -> list[Neighbourhoods]:
    slices_by_part = [
        np.array_split(bits, -(-len(bits) // SLICE_BITS)) for bits in partitions
    ]
    all_slices = [bits for slices in slices_by_part for bits in slices]
    num_bins = 1 << SLICE_BITS

    def build_histograms(fingerprints: pa.Array) -> np.ndarray:
        projections = (
            _project_bits(fingerprints.to_numpy(), bits) for bits in all_slices
        )
        return np.concatenate(
            [np.bincount(projection, minlength=num_bins) for projection in projections]
        )

    def count_by_distance(histogram: np.ndarray, width: int) -> np.ndarray:
        neighbour_counts = np.zeros((max_distance + 1, num_bins))
        for distance, counts in enumerate(neighbour_counts):
            for flipped in combinations(range(width), distance):
                counts += histogram[np.arange(num_bins) ^ _bitmask(flipped)]
        return neighbour_counts

    histograms = iter(
        sum_count_vectors(values, build_histograms, len(all_slices) * num_bins).reshape(
            -1, num_bins
        )
    )
    return [
        [(bits, count_by_distance(next(histograms), len(bits))) for bits in slices]
        for slices in slices_by_part
    ]


def _costs(fingerprints: np.ndarray, slices: Neighbourhoods, total: int) -> np.ndarray:
    """Estimate probes plus candidates for each threshold from -1, assuming independent slices."""
    candidates, *others = (
        counts[:, _project_bits(fingerprints, bits)] for bits, counts in slices
    )
    distances = range(len(candidates))
    width = sum(len(bits) for bits, _ in slices)
    for other in others:
        candidates = (
            np.stack(
                [(candidates[: d + 1] * other[d::-1]).sum(axis=0) for d in distances]
            )
            / total
        )
    probes = np.array([[float(comb(width, distance))] for distance in distances])
    return np.vstack(
        [np.zeros(len(fingerprints)), np.cumsum(candidates + probes, axis=0)]
    )


def _generate_probes(
    fingerprints: np.ndarray, partitions: list[list[int]], thresholds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield every signature within each fingerprint's threshold, for each partition."""
    for part, (bits, part_thresholds) in enumerate(zip(partitions, thresholds)):
        for distance in range(part_thresholds.max(initial=-1) + 1):
            flip_masks = np.array(
                [_bitmask(flipped) for flipped in combinations(bits, distance)],
                np.int64,
            )
            queries = fingerprints[part_thresholds >= distance]
            for chunk in np.array_split(
                queries, 1 + len(queries) * len(flip_masks) // 100_000
            ):
                signatures = ((chunk & _bitmask(bits))[:, None] ^ flip_masks).ravel()
                part_ids = np.full(len(signatures), part, np.int32)
                columns = [part_ids, signatures, chunk.repeat(len(flip_masks))]
                yield pa.record_batch(columns, ["part", "signature", "a"])


def _bitmask(bits: Partition) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _project_bits(fingerprints: np.ndarray, bits: Partition) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )
