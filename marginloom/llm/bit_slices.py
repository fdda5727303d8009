"""Hamming-radius search over 64-bit fingerprints stored as vertical bit planes.

Each block holds 64 fingerprints, with word p containing bit p of every fingerprint. A single
bitwise operation therefore updates 64 distance counters, which are also stored as bit planes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from marginloom.llm.batches import segment_indices

_ALL_BITS_MASK = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8
# Number of fingerprint-to-block comparisons per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 2**14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit i of row p, column b is bit p of fingerprint 64 * b + i."""
    padded = np.zeros(-(-len(fingerprints) // 64) * 64, "<u8")
    padded[: len(fingerprints)] = fingerprints
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(bits.T.ravel(), bitorder="little").view("<u8").reshape(64, -1)


def find_pairs_within_radius(
    fingerprints: np.ndarray, start: np.ndarray, end: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of pairs (i, j) within Hamming ``radius``, where ``start[i] <= j < end[i]``."""
    planes = to_bit_planes(fingerprints)
    block_counts = np.where(start < end, (end + 63) // 64 - start // 64, 0)
    split_points = np.flatnonzero(np.diff(np.cumsum(block_counts) // _CHUNK_SIZE)) + 1
    for chunk in np.split(np.arange(len(fingerprints)), split_points):
        segment_ids, block_offsets = segment_indices(block_counts[chunk])
        row = chunk[segment_ids]
        block = start[row] // 64 + block_offsets
        excluded = _low_bits_mask(start[row] - 64 * block) | ~_low_bits_mask(
            end[row] - 64 * block
        )
        active, match_masks = _match_blocks(
            fingerprints[row], planes, block, excluded, radius
        )
        lanes = np.flatnonzero(
            np.unpackbits(match_masks.view(np.uint8), bitorder="little")
        )
        matches = active[lanes // 64]
        yield row[matches], 64 * block[matches] + lanes % 64


def _low_bits_mask(count: np.ndarray) -> np.ndarray:
    return np.where(
        count > 0,
        _ALL_BITS_MASK >> (64 - count.clip(1, 64)).astype(np.uint64),
        np.uint64(0),
    )


def _match_blocks(
    queries: np.ndarray,
    planes: np.ndarray,
    block: np.ndarray,
    excluded: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of queries with a match in their block, and bitmasks of matching lanes.

    Counters are initialized so that a lane overflows into ``excluded`` as soon as its distance
    exceeds the radius. A block is pruned once all of its lanes are excluded.
    """
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(block), _ALL_BITS_MASK * (bias >> bit & 1)) for bit in range(width)
    ]
    queries, active = queries.view(np.int64), np.arange(len(block))
    for plane in range(0, 64, 2):
        a, b = (
            planes[p][block] ^ (queries << (63 - p) >> 63).view(np.uint64)
            for p in (plane, plane + 1)
        )
        # A carry-save adder consumes two planes at once; only its carry propagates to higher bits.
        partial_sum = a ^ b
        carry = a & b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for bit in range(1, width):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        excluded = excluded | carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            candidates = np.flatnonzero(excluded != _ALL_BITS_MASK)
            active, queries, block, excluded, *counters = (
                values[candidates]
                for values in (active, queries, block, excluded, *counters)
            )
            if not len(active):
                break
    return active, ~excluded
