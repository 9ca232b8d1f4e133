import random
from collections import Counter

import pytest

from riskloom.llm import queries
from riskloom.llm.token_counts import (
    AllocationRule,
    count_section_tokens,
    prose_sections,
    with_field_sections,
)
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_prose,
    with_colliding_columns,
)
from tests.support import make_df, read_table, rows_of

SECTIONED_DOCS_SCHEMA = "doc_id long, text string, sections array<struct<name: string, start: long, end: long>>"
ALLOCATION_SELECTORS = {
    AllocationRule.FIRST_CHARACTER: min,
    AllocationRule.LAST_CHARACTER: max,
    AllocationRule.LARGEST_OVERLAP: lambda overlaps: overlaps.most_common(1)[0][0],
}


def columns(df, *names):
    return [tuple(row[name] for name in names) for row in rows_of(df)]


@pytest.mark.parametrize("rule", AllocationRule)
def test_allocation_matches_per_character_reference(spark, vocabulary, encode, rule):
    rng = random.Random(2)
    rows = []
    expected_tokens = Counter()
    expected_crossing = Counter()
    for doc_id in range(40):
        text = f"{generate_prose(doc_id, 30)} 😀字 extraordinarily\n\nlong"
        boundaries = [0, *sorted(rng.sample(range(1, len(text)), 60)), len(text)]
        rows.append(
            (
                doc_id,
                text,
                [("part", *span) for span in zip(boundaries, boundaries[1:])][::-1],
            )
        )
        section_by_offset = [
            sum(boundary <= offset for boundary in boundaries) - 1
            for offset in range(len(text))
        ]
        for start, end in encode(text).offsets:
            overlaps = Counter(section_by_offset[start:end])
            expected_tokens[doc_id, ALLOCATION_SELECTORS[rule](overlaps)] += 1
            expected_crossing.update(
                (doc_id, section) for section in overlaps if len(overlaps) > 1
            )

    counts = count_section_tokens(
        make_df(spark, SECTIONED_DOCS_SCHEMA, *rows), vocabulary, rule
    )
    assert columns(counts, "doc_id", "section", "tokens", "crossing_tokens") == [
        (
            doc_id,
            section,
            expected_tokens[doc_id, section],
            expected_crossing[doc_id, section],
        )
        for doc_id in range(40)
        for section in range(61)
    ]


def test_normalizes_null_overlapping_and_out_of_range_sections(spark, vocabulary):
    sections = [
        ("b", 2, 7),
        ("a", -5, 3),
        None,
        ("c", None, 9),
        ("in", 4, 5),
        ("end", 13, 99),
        ("x", 9, 8),
    ]
    rows = [
        (1, "one two three four", sections),
        (None, "one", None),
        (2, None, sections),
        (2, None, []),
    ]
    counts = count_section_tokens(
        with_colliding_columns(make_df(spark, SECTIONED_DOCS_SCHEMA, *rows)), vocabulary
    )
    assert columns(
        counts, "doc_id", "name", "start", "end", "tokens", "doc_tokens"
    ) == [
        (1, "a", 0, 3, 1, 4),
        (1, "b", 3, 7, 1, 4),
        (1, None, 7, 13, 1, 4),
        (1, "end", 13, 18, 1, 4),
        (None, None, 0, 3, 1, 1),
        (2, None, 0, 0, 0, 0),
        (2, None, 0, 0, 0, 0),
    ]


def test_counts_field_sections_with_both_tokenizer_types(
    spark, vocabulary, word_vocabulary
):
    fields_df = make_df(
        spark,
        "doc_id long, title string, note string, body string",
        (1, "A title", None, "the body"),
    )
    docs = with_field_sections(fields_df, ["title", "note", "body"], separator=" ")
    for tokenizer, separator_tokens in ((vocabulary, 1), (word_vocabulary, 0)):
        counts = columns(count_section_tokens(docs, tokenizer), "name", "tokens")
        assert counts == [("title", 2), (None, separator_tokens), ("body", 2)]


def test_section_counts_sum_to_document_totals(spark, vocabulary, encode, sample_dir):
    def count_prose_tokens(rows):
        docs = documents(spark, rows)
        return count_section_tokens(docs, vocabulary, find_sections=prose_sections)

    sample_rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table(sample_dir, "documents")
    ]
    for rows, counts in (
        (edge_case_documents(), count_prose_tokens(edge_case_documents())),
        (sample_rows, queries.section_tokens(spark, sample_dir)),
        ([], count_prose_tokens([])),
    ):
        totals = rows_of(counts.groupBy("doc_id", "doc_tokens").sum("tokens"))
        expected = {(doc_id, *[len(encode(text).ids)] * 2) for doc_id, text in rows}
        assert {tuple(row.values()) for row in totals} == expected
