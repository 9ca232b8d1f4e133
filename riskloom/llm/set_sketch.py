"""SetSketch (Ertl, 2021): one-byte registers with HyperLogLog merging and MinHash-style matching.

Each set element generates a sequence of points with exponentially distributed gaps, and each
point is assigned to a random register. A register stores the negative logarithm of its minimum
point, quantized to a byte. The sketch of a union is therefore the element-wise maximum, and the
probability that two sets collide in a register is at least their Jaccard similarity.
"""

from math import log

import numpy as np

from riskloom.llm.tasks import chunk_by_cost

# With this base and rate, one byte covers cardinalities from 1 to 100 million.
_BASE, _RATE, _TOP = 1.1, 20.0, 255
_POINTS_PER_BATCH = 1 << 16
_BISECTION_STEPS = 12

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def build_sketches(
    elements: np.ndarray, offsets: np.ndarray, num_registers: int
) -> np.ndarray:
    """Build one row of registers for each set of hashes delimited by ``offsets``.

    An empty set yields all zeros. Large sets are sketched in chunks, which are then merged.
    """
    sketches = np.zeros((len(offsets) - 1, num_registers), np.uint8)
    for batch in chunk_by_cost(np.diff(offsets) + num_registers, _POINTS_PER_BATCH):
        batch_offsets = offsets[batch.start : batch.stop + 1]
        for start in range(batch_offsets[0], batch_offsets[-1], _POINTS_PER_BATCH):
            chunk_offsets = batch_offsets.clip(start, start + _POINTS_PER_BATCH)
            minima = _min_points_per_register(
                elements[chunk_offsets[0] : chunk_offsets[-1]],
                np.diff(chunk_offsets),
                num_registers,
            )
            register_values = np.floor(1 - np.log(minima) / log(_BASE)).clip(0, _TOP)
            sketches[batch] = merge_sketches(
                sketches[batch], register_values.astype(np.uint8)
            )
    return sketches


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise, returning the sketch of each union."""
    return np.maximum(left, right)


def estimate_jaccard_similarity(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity for each pair of non-empty set sketches.

    The estimate uses the counts of greater, smaller and equal registers along with the set sizes.
    The log-likelihood is concave, so its maximum is found by bisection on the derivative.
    """
    greater_counts = np.array(
        [_count_per_row(left > right), _count_per_row(right > left)]
    )
    equal_counts = left.shape[1] - greater_counts.sum(axis=0)
    relative_sizes = np.array([left_sizes, right_sizes]) / (left_sizes + right_sizes)

    estimate = step = relative_sizes.min(axis=0) / relative_sizes.max(axis=0) / 2
    for _ in range(_BISECTION_STEPS):
        # A set is more likely to have the greater register the more of the union is unique to it.
        log_arg = 1 - (1 - 1 / _BASE) * (
            relative_sizes - relative_sizes[::-1] * estimate
        )
        p_greater = -np.log(log_arg) / log(_BASE)
        gradient = (
            relative_sizes[::-1]
            / log_arg
            * (equal_counts / (1 - p_greater.sum(axis=0)) - greater_counts / p_greater)
        )
        step = step / 2
        estimate = estimate + np.where(gradient.sum(axis=0) > 0, step, -step)
    return estimate


def _count_per_row(mask: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.packbits(mask, axis=1)).sum(axis=1, dtype=np.int32)


def _min_points_per_register(
    elements: np.ndarray, sizes: np.ndarray, num_registers: int
) -> np.ndarray:
    """Return each set's minimum point per register, pruning elements that can no longer lower any."""
    minima = np.full((len(sizes), num_registers), np.inf)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        num_active_sets = np.count_nonzero(np.diff(set_indices)) + 1
        num_steps = max(1, num_active_sets * num_registers // len(elements))
        counters = np.arange(
            num_drawn, num_drawn := num_drawn + num_steps, dtype=np.uint64
        )
        random_bits = mix_hash64(elements[:, None] + counters * _SPLITMIX_INCREMENT)

        uniform = ((random_bits >> np.uint64(32)).view(np.int64) + 0.5) / (1 << 32)
        points = np.log(uniform) / (-_RATE * num_registers)
        points[:, 0] += last_points
        np.cumsum(points, axis=1, out=points)
        register_indices = (
            (random_bits & np.uint64(0xFFFFFFFF)).view(np.int64) * num_registers
        ) >> 32
        register_indices += set_indices[:, None] * num_registers
        np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())

        is_active = points[:, -1] < minima.max(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        last_points = points[is_active, -1]
    return minima
