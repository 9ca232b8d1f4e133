"""Longest common subsequence (LCS) of two sequences in linear space (Hirschberg, 1975)."""

from collections.abc import Iterator, Sequence

import numpy as np

_STRIPE = 8192


def longest_common_subsequence(
    left: Sequence[int], right: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the (left, right) index pairs of a longest common subsequence, in ascending order."""
    common_values = set(left).intersection(right)
    left_indices, right_indices = (
        [i for i, value in enumerate(seq) if value in common_values]
        for seq in (left, right)
    )
    pairs = _align(
        [left[i] for i in left_indices], [right[j] for j in right_indices], 0, 0
    )
    return sorted((left_indices[i], right_indices[j]) for i, j in pairs)


def _align(
    left: list[int], right: list[int], left_offset: int, right_offset: int
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of an LCS, in no particular order.

    The common prefix and suffix are matched first, a fast path for pages that share a template.
    """
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    yield from ((left_offset + i, right_offset + i) for i in range(prefix_len))
    left_end = left_offset + len(left)
    right_end = right_offset + len(right)
    yield from ((left_end - i, right_end - i) for i in range(1, suffix_len + 1))

    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    left_offset, right_offset = left_offset + prefix_len, right_offset + prefix_len
    if len(left) == 1 and left[0] in right:
        yield left_offset, right_offset + right.index(left[0])
    elif len(left) > 1 and right:
        mid = len(left) // 2
        backward_lengths = _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        split = int(
            np.argmax(_compute_lcs_lengths(left[:mid], right) + backward_lengths)
        )
        yield from _align(left[:mid], right[:split], left_offset, right_offset)
        yield from _align(
            left[mid:], right[split:], left_offset + mid, right_offset + split
        )


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _compute_lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``.

    Uses the bit-parallel algorithm of Hyyrö (2004). Each stripe of ``right`` is a bit vector whose
    bits are set where the length does not increase, so one addition updates the whole stripe.
    Carries propagate to the next stripe.
    """
    carries, increments = [0] * len(left), [False]
    for start in range(0, len(right), _STRIPE):
        stripe = right[start : start + _STRIPE]
        match_masks = {}
        for i, value in enumerate(stripe):
            match_masks[value] = match_masks.get(value, 0) | 1 << i
        width = len(stripe)
        bit_vector = full_mask = (1 << width) - 1
        for row, value in enumerate(left):
            matched = bit_vector & match_masks.get(value, 0)
            total = bit_vector + matched + carries[row]
            bit_vector, carries[row] = (
                total | (bit_vector ^ matched)
            ) & full_mask, total >> width
        increments += (bit == "0" for bit in reversed(f"{bit_vector:0{width}b}"))
    return np.cumsum(increments)
