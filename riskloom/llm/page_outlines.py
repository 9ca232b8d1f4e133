"""Compact page outlines for comparing pages: a few bytes per line plus a sketch of the text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from riskloom.llm.alignment import longest_common_subsequence
from riskloom.llm.html_lines import Line, Page, LineCategory
from riskloom.llm.set_sketch import build_sketches
from riskloom.llm.shingles import shingle_sets

_LINE_DTYPE = np.dtype(
    [("key", "<u8"), ("weight", "<u4"), ("standing", "u1"), ("in_story", "?")]
)
_HEADLINE_BYTES = 8
_REGISTERS = 64
_SHINGLE_WORDS = 5
# Typical length of labels, dates and menu items, which say little about a page's topic.
_MAX_LABEL_LENGTH = 20


class Outline(NamedTuple):
    """A page's headline hash (0 if absent), a SetSketch of its body text, and per-line records."""

    headline: int
    sketch: np.ndarray
    lines: np.ndarray

    @classmethod
    def unpack(cls, data: bytes) -> "Outline":
        """Deserialize one value produced by ``serialize_outlines``."""
        return cls(
            int.from_bytes(data[:_HEADLINE_BYTES]),
            np.frombuffer(data, np.uint8, _REGISTERS, _HEADLINE_BYTES),
            np.frombuffer(data, _LINE_DTYPE, offset=_HEADLINE_BYTES + _REGISTERS),
        )


def version_of(page: Page) -> int:
    """Return a signed 64-bit hash that is equal for pages differing only in their slot contents."""
    return xxh3_64_intdigest(_serialize_lines(page), _hash_headline(page)) - (1 << 63)


def serialize_outlines(pages: list[Page]) -> pa.Array:
    """Serialize the outline of each page to bytes."""
    texts = [
        "\n".join(line.text for line in page.lines if _line_weight(line))
        for page in pages
    ]
    shingles = shingle_sets(pa.array(texts, pa.large_string()), _SHINGLE_WORDS)
    outlines = (
        _hash_headline(page).to_bytes(_HEADLINE_BYTES)
        + sketch.tobytes()
        + _serialize_lines(page)
        for page, sketch in zip(pages, build_sketches(*shingles, _REGISTERS))
    )
    return pa.array(outlines, pa.binary())


def are_near_duplicates(left: Outline, right: Outline, min_overlap: float) -> bool:
    """Return whether two pages contain the same article, which diffing would remove from both.

    Pages match if at least a ``min_overlap`` fraction of either page's body text is in lines they
    share, or if both have that fraction of their word shingles in common. They also match if they
    have the same headline and the longest line of one appears in both. Pages with distinct articles
    and different headlines never match, regardless of how much template they share.
    """
    if (
        left.headline != right.headline
        and _has_distinct_story(left, right)
        and _has_distinct_story(right, left)
    ):
        return False
    for lines, other_lines in ((left.lines, right.lines), (right.lines, left.lines)):
        other_keys = set(other_lines["key"].tolist())
        content_lines = [
            line for line in lines.tolist() if line[2] != LineCategory.FURNITURE
        ]
        weights = [weight for _, weight, *_ in content_lines]
        shared_weights = [
            weight for key, weight, *_ in content_lines if key in other_keys
        ]
        if shared_weights and (
            len(shared_weights) == len(weights)
            or sum(shared_weights) >= min_overlap * sum(weights) > 0
        ):
            return True
        if (
            shared_weights
            and left.headline == right.headline != 0
            and max(shared_weights) == max(weights)
        ):
            return True
    similarity = np.count_nonzero(left.sketch == right.sketch) / _REGISTERS
    return bool(left.sketch.any() and similarity >= min_overlap / (2 - min_overlap))


def find_shared_positions(left: Outline, right: Outline) -> list[list[int]]:
    """Return each page's line indices in the longest common subsequence, except article prose."""
    aligned_pairs = longest_common_subsequence(
        left.lines["key"].tolist(), right.lines["key"].tolist()
    )
    categories_by_page = (
        outline.lines["standing"].tolist() for outline in (left, right)
    )
    return [
        [
            pair[side]
            for pair in aligned_pairs
            if categories[pair[side]] != LineCategory.ARTICLE_PROSE
        ]
        for side, categories in enumerate(categories_by_page)
    ]


def _has_distinct_story(outline: Outline, other: Outline) -> bool:
    """Return whether the article has non-label lines and none of them appear in ``other``."""
    story_keys = outline.lines[
        outline.lines["in_story"] & (outline.lines["weight"] > 1)
    ]["key"].tolist()
    return bool(story_keys) and set(story_keys).isdisjoint(other.lines["key"].tolist())


def _line_weight(line: Line) -> int:
    return (
        0
        if line.in_slot
        else max(len(line.text) - _MAX_LABEL_LENGTH, int(line.is_prose))
    )


def _hash_headline(page: Page) -> int:
    return xxh3_64_intdigest(page.headline.encode()) if page.headline else 0


def _serialize_lines(page: Page) -> bytes:
    records = [
        (line.key, _line_weight(line), line.standing, index in page.story)
        for index, line in enumerate(page.lines)
    ]
    return np.array(records, _LINE_DTYPE).tobytes()
