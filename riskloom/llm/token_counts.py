"""Per-section token counts that are consistent with encoding the whole document.

Encoding sections separately gives counts that do not sum to the document total, because tokens
can cross section boundaries. Instead, each text is encoded once, token character spans are joined
to the sections they overlap, and an allocation rule assigns tokens that overlap several sections.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from enum import Enum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat_ws, length, lit, struct, transform

from riskloom.llm.documents import sanitize_text
from riskloom.llm.tasks import Batches, map_batches, slice_batches, get_column_type
from riskloom.llm.tokens import Vocabulary, encoder_for

_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = (
    "section long, name string, start long, end long, "
    "tokens long, crossing_tokens long, doc_tokens long"
)
_FIRST_SENTENCE = re.compile(r"\s*.*?(?:[.!?](?:\s+|\Z)|\n\s*|\Z)")
_LINE = re.compile(r".+\n*")

# Returns the (name, start, end) of each section of a text.
SectionFinder = Callable[[str], Iterable[tuple[str, int, int]]]


class AllocationRule(Enum):
    """Rule for assigning a token that crosses a section boundary to a single section."""

    FIRST_CHARACTER = "the one in which the token begins"
    LAST_CHARACTER = "the one in which the token ends"
    LARGEST_OVERLAP = (
        "the one that holds most of its characters, and the earliest of equals"
    )


def count_section_tokens(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    rule: AllocationRule = AllocationRule.LARGEST_OVERLAP,
    find_sections: SectionFinder | None = None,
) -> DataFrame:
    """Return one row per section of each ``text``, with ``tokens`` summing to ``doc_tokens``.

    Sections are read from the ``sections`` column (``name``, plus ``start`` and ``end`` in code
    points), or computed by ``find_sections`` if it is given. They are returned in order, with a
    zero-based index in ``section``. ``crossing_tokens`` counts the tokens a section shares with
    another, regardless of which one they were allocated to. No shuffle is required.

    Sections are clipped to the text, and any overlap goes to the earlier section, or to the longer
    one on a tie. Sections that are null, have a null bound or end up empty are dropped. Uncovered
    text becomes unnamed sections, and a null or empty text yields one unnamed section with zero
    tokens. Very long texts are processed in chunks without truncation. Every row is counted, even
    if its id is null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    sections = transform(
        "sections",
        lambda section: struct(section["name"], section["start"], section["end"]),
    ).cast(_SECTIONS_TYPE)
    section_cols = [] if find_sections else [sections.alias("sections")]
    texts_df = docs_df.select("doc_id", sanitize_text(), *section_cols)
    schema = f"doc_id {get_column_type(texts_df, 'doc_id')}, {_COUNTS_SCHEMA}"
    return map_batches(
        texts_df, partial(_count_partition, vocabulary, rule, find_sections), schema
    )


def prose_sections(text: str) -> Iterator[tuple[str, int, int]]:
    """Split plain prose into a lead sentence followed by one paragraph section per line."""
    lead = _FIRST_SENTENCE.match(text)
    yield "lead", *lead.span()
    yield from (
        ("paragraph", *line.span()) for line in _LINE.finditer(text, lead.end())
    )


def with_field_sections(
    df: DataFrame, fields: list[str], separator: str = "\n"
) -> DataFrame:
    """Return ``doc_id``, the fields concatenated as ``text``, and their spans as ``sections``."""
    values = [sanitize_text(field) for field in fields]
    sections, start = [], lit(0)
    for field, value in zip(fields, values):
        end = start + length(value)
        sections.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = concat_ws(separator, *values)
    return df.select("doc_id", text.alias("text"), array(*sections).alias("sections"))


def _count_partition(
    vocabulary: Vocabulary,
    rule: AllocationRule,
    find: SectionFinder | None,
    batches: Batches,
) -> Batches:
    for batch in slice_batches(batches, "text"):
        lengths = pc.utf8_length(batch["text"]).to_numpy()
        section_lists = (
            map(find, batch["text"].to_pylist())
            if find
            else _iter_section_lists(batch["sections"])
        )
        section_rows = [
            (doc_index, section_index, *section)
            for doc_index, sections in enumerate(section_lists)
            for section_index, section in enumerate(
                _normalize_sections(sections, int(lengths[doc_index]))
            )
        ]
        doc_indices, section_indices, names, starts, ends = zip(*section_rows)
        doc_indices = np.array(doc_indices)
        # Offsets refer to the batch's concatenated texts, so one interval join covers them all.
        boundaries = np.r_[0, np.cumsum(np.subtract(ends, starts))]
        spans = encoder_for(vocabulary).spans(batch["text"])
        token_counts, crossing_counts = sum(
            np.array(_allocate_tokens(*chunk, boundaries, rule)) for chunk in spans
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "section": section_indices,
                "name": pa.array(names, pa.string()),
                "start": starts,
                "end": ends,
                "tokens": token_counts,
                "crossing_tokens": crossing_counts,
                "doc_tokens": np.bincount(doc_indices, token_counts).astype(np.int64)[
                    doc_indices
                ],
            }
        )


def _iter_section_lists(sections: pa.ListArray) -> Iterator[list[tuple]]:
    flat_sections = list(
        zip(*(field.to_pylist() for field in sections.flatten().flatten()))
    )
    sizes = pc.list_value_length(sections).fill_null(0).to_numpy()
    return (
        flat_sections[end - size : end] for size, end in zip(sizes, np.cumsum(sizes))
    )


def _normalize_sections(
    sections: Iterable[tuple], text_length: int
) -> Iterator[tuple[str | None, int, int]]:
    """Yield sorted sections that cover the text with no gaps or overlaps."""
    valid_sections = (section for section in sections if None not in section[1:])
    prev_end = 0
    for name, start, end in sorted(
        valid_sections, key=lambda section: (section[1], -section[2])
    ):
        start = max(start, prev_end)
        end = min(end, text_length)
        if start < end:
            if prev_end < start:
                yield None, prev_end, start
            yield name, start, end
            prev_end = end
    if prev_end < text_length or not text_length:
        yield None, prev_end, text_length


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: AllocationRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allocated and crossing token counts of each section in ``boundaries``."""
    num_sections = len(boundaries) - 1
    token_sections = (
        np.searchsorted(boundaries, starts, side="right").clip(max=num_sections) - 1
    )
    crossing_tokens = np.flatnonzero(ends > boundaries[token_sections + 1])
    sections_spanned = (
        np.searchsorted(boundaries, ends[crossing_tokens], side="left")
        - token_sections[crossing_tokens]
    )

    # Explode each crossing token into one (token, section) pair per section it overlaps.
    token_idx = np.repeat(crossing_tokens, sections_spanned)
    pair_offsets = np.cumsum(sections_spanned) - sections_spanned
    section_idx = (
        token_sections[token_idx]
        + np.arange(len(token_idx))
        - np.repeat(pair_offsets, sections_spanned)
    )
    overlap = np.minimum(ends[token_idx], boundaries[section_idx + 1]) - np.maximum(
        starts[token_idx], boundaries[section_idx]
    )
    priority = {
        AllocationRule.FIRST_CHARACTER: -section_idx,
        AllocationRule.LAST_CHARACTER: section_idx,
        AllocationRule.LARGEST_OVERLAP: overlap,
    }[rule]
    token_sections[crossing_tokens] = section_idx[
        np.lexsort((section_idx, -priority, token_idx))[pair_offsets]
    ]
    return np.bincount(token_sections, minlength=num_sections), np.bincount(
        section_idx, minlength=num_sections
    )
