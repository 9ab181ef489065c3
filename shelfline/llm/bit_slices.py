"""Bit-sliced Hamming distance search within buckets of 64-bit fingerprints.

Fingerprints are transposed into bit planes. Each plane holds one bit per fingerprint, so one machine word covers
a block of 64. A probe is compared with a whole block by accumulating per-plane differences in bit-sliced
counters, and the block is pruned once all of its distances exceed the radius.
"""

import numpy as np

from shelfline.llm.tasks import expand_counts

_LANES = 64
_PLANES_BETWEEN_CHECKS = 8
# Masks with the lowest n bits set, for n from 0 to 64.
_LOW_BIT_MASKS = np.array([(1 << n) - 1 for n in range(_LANES + 1)], np.uint64).view(
    np.int64
)


def find_hamming_pairs(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs ``i < j < bucket_ends[i]`` whose fingerprints differ in at most ``radius`` bits."""
    planes = _to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    probe, block_offset = expand_counts(
        np.where(
            starts < bucket_ends, (bucket_ends - 1) // _LANES - starts // _LANES + 1, 0
        )
    )
    block = starts[probe] // _LANES + block_offset
    bound_masks = [
        _LOW_BIT_MASKS[np.clip(bound[probe] - block * _LANES, 0, _LANES)]
        for bound in (starts, bucket_ends)
    ]
    active_mask = bound_masks[1] & ~bound_masks[0]

    # Initialize the counters so that they overflow exactly when a distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    initial_count = (1 << counter_bits) - 1 - radius
    counter = [
        np.full(len(probe), -(initial_count >> digit & 1), np.int64)
        for digit in range(counter_bits)
    ]
    for bit in range(0, 64, 2):
        probe_values = fingerprints[probe]
        a, b = (
            planes[n][block] ^ (probe_values << (63 - n) >> 63) for n in (bit, bit + 1)
        )
        # Use a carry-save adder to add two planes to the least significant digit at once.
        partial_sum = counter[0] ^ a
        counter[0], carry = partial_sum ^ b, (counter[0] & a) | (partial_sum & b)
        for digit in range(1, counter_bits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        active_mask &= ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active_blocks = np.flatnonzero(active_mask)
            probe, block, active_mask, *counter = (
                array[active_blocks] for array in (probe, block, active_mask, *counter)
            )

    row, lane = np.nonzero(_bits(active_mask))
    return probe[row], block[row] * _LANES + lane


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges from ``left`` to ``right``."""
    root = np.arange(n_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    return np.ascontiguousarray(
        np.packbits(_bits(padded).T, axis=1, bitorder="little")
    ).view("<i8")


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
