"""Convert texts to sets of 64-bit hashes of their word shingles (n-grams)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from riskloom.llm.set_sketch import mix_hash64
from riskloom.llm.word_splitter import WordSplitter

_WORD_SPLITTER = WordSplitter(rb"[\x20\x09-\x0D]")


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-null text's sorted, distinct shingle hashes as a flat array with offsets."""
    hash_chunks = [[] for _ in range(len(texts))]
    word_counts, tail = np.zeros(len(texts), np.int64), np.empty(0, np.uint64)
    for word_hashes, text_indices in _WORD_SPLITTER.numbered(
        texts, xxh3_64_intdigest, np.uint64
    ):
        chunk_counts = np.bincount(text_indices, minlength=len(texts))
        nonempty_indices = np.flatnonzero(chunk_counts)
        for text_idx, (start, end) in zip(
            nonempty_indices,
            pairwise(np.r_[0, np.cumsum(chunk_counts[nonempty_indices])]),
        ):
            segment = word_hashes[start:end]
            if word_counts[text_idx]:
                # Prepend the previous chunk's trailing words so shingles can span the boundary.
                segment = np.concatenate([tail, segment])
            if word_counts[text_idx] < shingle_words:
                hash_chunks[text_idx].clear()
            hash_chunks[text_idx].append(
                _hash_shingles(segment, min(shingle_words, len(segment)))
            )
            tail = segment[max(0, len(segment) - shingle_words + 1) :]
        word_counts += chunk_counts
    hash_sets = [
        _unique_values(np.concatenate([tail[:0], *hashes])) for hashes in hash_chunks
    ]
    return np.concatenate([tail[:0], *hash_sets]), np.cumsum([0, *map(len, hash_sets)])


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    num_shingles = len(word_hashes) - width + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, width):
        hashes = mix_hash64(hashes) + word_hashes[offset : offset + num_shingles]
    return hashes


def _unique_values(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
