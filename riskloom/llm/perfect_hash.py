"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui et al., 2009).

Each key is represented by two independent 64-bit hashes. The first selects a bucket. The second is
mixed with that bucket's pilot value, so that n keys map one-to-one onto slots 0 to n - 1.
"""

from itertools import count

import numpy as np

PILOT_TYPE = np.dtype("<i4")

_KEYS_PER_BUCKET = 2


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``num_keys`` keys."""
    return num_keys // _KEYS_PER_BUCKET + 1


def compute_buckets(hashes: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's bucket, which is its index into the pilot array."""
    return (_splitmix64_mix(hashes) % np.uint64(bucket_count(num_keys))).astype(
        np.int64
    )


def compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, num_keys: int
) -> np.ndarray:
    """Return each key's slot from its bucket's pilot. Negative pilots encode the slot directly."""
    displaced = _splitmix64_mix(
        fingerprints ^ _splitmix64_mix(pilots.astype(np.uint64))
    ) % np.uint64(num_keys)
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))


def find_pilots(hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Find pilots that map keys to slots without collisions, placing the largest buckets first."""
    num_keys = len(hashes)
    buckets = compute_buckets(hashes, num_keys)
    order = np.lexsort((fingerprints, buckets))
    buckets = buckets[order]
    fingerprints = fingerprints[order]
    if np.any((buckets[1:] == buckets[:-1]) & (fingerprints[1:] == fingerprints[:-1])):
        raise ValueError("keys must be distinct")

    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    pilots = np.zeros(len(bucket_sizes), PILOT_TYPE)
    occupied = np.zeros(num_keys, bool)
    for size in range(bucket_sizes.max(), 1, -1):
        pending_buckets = np.flatnonzero(bucket_sizes == size)
        pending_keys = fingerprints[bucket_sizes[buckets] == size].reshape(-1, size)
        for pilot in count():
            if not len(pending_buckets):
                break
            slots = compute_slots(pending_keys, np.array([pilot], PILOT_TYPE), num_keys)
            _, inverse, slot_counts = np.unique(
                slots.ravel(), return_inverse=True, return_counts=True
            )
            placed = (
                (slot_counts[inverse].reshape(slots.shape) == 1) & ~occupied[slots]
            ).all(axis=1)
            occupied[slots[placed]] = True
            pilots[pending_buckets[placed]] = pilot
            pending_buckets = pending_buckets[~placed]
            pending_keys = pending_keys[~placed]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
