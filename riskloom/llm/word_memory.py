"""Fixed-size cache that maps words to their token ids."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from riskloom.llm.tasks import concat_ranges, get_utf8_buffers

_SLOT_BITS = 19
_KEY_BYTES = 24
_MAX_IDS_PER_WORD = 11
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8(255)).view(
    np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class WordCache:
    """Direct-mapped cache that wraps a word encoder and calls it only for cache misses.

    The key is the word's bytes, so a hash collision never returns the wrong ids. Words that are
    too long for a slot, or have been evicted by another word, are encoded again.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], vocab_size: int
    ) -> None:
        self._encode = encode
        self._keys = np.zeros((1 << _SLOT_BITS, _KEY_BYTES // 8), np.uint64)
        # Each slot stores the token count (0 if the slot is empty), followed by the token ids.
        self._ids = np.zeros(
            (1 << _SLOT_BITS, 1 + _MAX_IDS_PER_WORD), np.min_scalar_type(vocab_size)
        )

    def ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word offsets. Words must be non-empty."""
        keys, key_fits, slots = _build_cache_keys(words)
        counts = self._ids[:, 0][slots].astype(np.int64)
        is_hit = key_fits & (counts > 0)
        for cached_part, lookup_part in zip(self._keys.take(slots, axis=0).T, keys.T):
            is_hit &= cached_part == lookup_part

        misses = np.flatnonzero(~is_hit)
        missed_words = words.take(misses).dictionary_encode()
        encoded = self._encode(missed_words.dictionary).take(missed_words.indices)
        encoded_ids = encoded.values.to_numpy()
        encoded_offsets = encoded.offsets.to_numpy()
        counts[misses] = np.diff(encoded_offsets)

        offsets = np.r_[0, np.cumsum(counts)]
        ids = self._ids.take(
            concat_ranges(slots * self._ids.shape[1] + 1, counts), mode="clip"
        )
        ids[concat_ranges(offsets[misses], counts[misses])] = encoded_ids

        cacheable = misses[key_fits[misses] & (counts[misses] <= _MAX_IDS_PER_WORD)]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        self._keys[target_slots] = keys[to_cache]
        self._ids[target_slots, 0] = counts[to_cache]
        self._ids[target_slots, 1:] = ids.take(
            offsets[to_cache, None] + np.arange(_MAX_IDS_PER_WORD), mode="clip"
        )
        return ids, offsets


def _build_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's cache key, whether the whole word fits in the key, and its slot index.

    A key is the word's leading bytes, padded with 0xFF, which never occurs in valid UTF-8.
    """
    data, offsets = get_utf8_buffers(words)
    padded = np.r_[data, np.zeros(_KEY_BYTES, np.uint8)]
    sliding_windows = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=(1,))
    lengths = np.diff(offsets)
    keys = sliding_windows[offsets[:-1]].view(np.uint64).reshape(-1, _KEY_BYTES // 8)
    keys |= (~_KEY_MASKS).take(lengths, axis=0, mode="clip")
    hashes = np.zeros(len(keys), np.uint64)
    for part in keys.T:
        hashes = (hashes ^ (hashes >> np.uint64(32)) ^ part) * _GOLDEN_RATIO
    return (
        keys,
        lengths <= _KEY_BYTES,
        (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64),
    )
