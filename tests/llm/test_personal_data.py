"""All addresses, numbers and access tokens in this module are synthetic test data."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract_all

from riskloom.llm import queries
from riskloom.llm.identifier_rules import CANDIDATE
from riskloom.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact,
    learn_trusted_cues,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    get_physical_plan,
    recorded_plans,
    with_colliding_columns,
)
from tests.support import collect_by_key, logged_tasks, read_table, rows_of

SEEDS_ONLY = BootstrapConfig(passes=0)
FRAGMENTS = [
    *"a@b.c x_1%@m-n.org @ . - + ( ) 😀 é _ 7 00 255 256 1.2.3.4 0001.2.3.99999999999".split(),
    *[
        "4111111111111111",
        "4111 1111-1111 1111",
        "4111111111111112",
        "+1 (555) 010-0000",
        " ",
        "\n",
    ],
]


def make_cue_chain_corpus():
    """Build a corpus that needs two bootstrapping passes.

    Email seeds establish the first cue. The handles that follow it establish a second cue,
    which in turn identifies a badge ID.
    """
    texts = [f"Please reach user{i}@example.com today" for i in range(20)]
    texts += [f"Please reach: HANDLE-{i}x" for i in range(5)]
    texts += [f"known alias HANDLE-{i}x" for i in range(5)]
    texts += ["known alias HANDLE-0x"] * 3 + ["known alias BADGE-77019"] * 2
    texts += ["😀 BADGE-77019 came up again"]
    texts += [f"one of the user{i}@example.com" for i in range(5)]
    texts += ["one of the others"] * 30 + ["one of the MODEL-90210"]
    texts += ["rare cue user1@example.com"] * 9 + ["rare cue SERIAL-31337"]
    return list(enumerate(texts))


def collect_discovered_identifiers(spark, rows, config):
    spans = collect_by_key(
        find_personal_data(documents(spark, rows), config), "doc_id", "spans"
    )
    return [
        (text[span["start"] : span["end"]], span["confidence"])
        for doc_id, text in rows
        for span in spans[doc_id]
        if span["kind"] == "identifier"
    ]


def test_seed_spans_match_reference_patterns(spark, cluster_plans):
    rng = random.Random(5)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=12))) for doc_id in range(100, 2100)
    ]
    rows += edge_case_documents()
    spans_df = find_personal_data(
        with_colliding_columns(documents(spark, rows)), SEEDS_ONLY
    )
    assert {
        doc_id: sorted((span["kind"], span["start"], span["end"]) for span in spans)
        for doc_id, spans in collect_by_key(spans_df, "doc_id", "spans").items()
    } == {doc_id: sorted(brute_force.find_pii_spans(text)) for doc_id, text in rows}


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_bootstrapping_discovers_new_identifiers_in_each_pass(spark, broadcast_rows):
    identifiers = collect_discovered_identifiers(
        spark, make_cue_chain_corpus(), BootstrapConfig(broadcast_rows=broadcast_rows)
    )
    first_confidence = 20 / 25 * 20 / 21
    second_confidence = 8 * first_confidence / 10 * 5 / 6
    handles = [(f"HANDLE-{i}x", pytest.approx(first_confidence)) for i in range(5)]
    badges = [
        ("BADGE-77019", pytest.approx(second_confidence * weight))
        for weight in (1, 1, 2 / 3)
    ]
    assert identifiers[:5] == handles and identifiers[-3:] == badges
    assert (
        identifiers[6]
        == ("HANDLE-1x", pytest.approx((first_confidence + second_confidence) / 2))
        and len(identifiers) == 16
    )


def test_short_and_common_values_are_redacted_only_after_a_cue(spark):
    texts = [f"contact user{i}@example.com" for i in range(30)]
    texts += ["contact AB123", "contact X9", "contact 7", "contact 2024-05-01"]
    texts += ["The law of 2024-05-01 passed", "by 7 votes", "in 7 days"]
    redacted = collect_by_key(
        redact(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    assert [redacted[doc_id] for doc_id in range(30, 37)] == [
        "contact <IDENTIFIER>"
    ] * 4 + texts[-3:]


@pytest.mark.parametrize("seed", [1, 2])
def test_cue_and_identifier_scores_match_reference(spark, seed):
    rng = random.Random(seed)
    addresses = [f"u{i}@example.com" for i in range(40)]
    codes = [f"K{i}" for i in range(30)]
    values_by_cue = {
        "write to": addresses * 5 + codes[:15] * 3,
        "mail": addresses * 4 + codes[:10] * 2 + ["1999"] * 3,
        "my handle": codes[:15] * 9 + codes[15:22],
        "next to": codes[22:] + ["1999", "nothing"] * 9,
    }
    cues = rng.choices(list(values_by_cue), [9, 9, 2, 3], k=1200)
    phrases = [f"{cue} {rng.choice(values_by_cue[cue])}" for cue in cues]
    rows = list(
        enumerate("; ".join(phrases[i : i + 4]) for i in range(0, len(phrases), 4))
    )

    expected_cues, expected_spans = brute_force.bootstrap_identifiers(rows)
    assert {step for _, step in expected_cues.values()} >= {1, 2}
    actual_cues = collect_by_key(
        learn_trusted_cues(documents(spark, rows)), "cue", "confidence", "step"
    )
    assert actual_cues == {
        cue: pytest.approx(score) for cue, score in expected_cues.items()
    }
    assert collect_discovered_identifiers(spark, rows, BootstrapConfig()) == [
        (value, pytest.approx(confidence)) for value, confidence in expected_spans
    ]


def test_common_phrases_and_single_seed_cues_are_not_trusted(spark):
    cues = collect_by_key(
        learn_trusted_cues(documents(spark, make_cue_chain_corpus())), "cue", "step"
    )
    assert cues == {"reach": 1, "please reach": 1, "alias": 2, "known alias": 2}


def test_redaction_preserves_rows_columns_and_other_text_without_python_udfs(spark):
    secret = "0123456789abcdef" * 2 + "01234567"
    cases = [
        (1, "😀 a@b.org\ufeff and 10.0.0.1.", "😀 <EMAIL>\ufeff and <IP>."),
        (1, "😀 a@b.org\ufeff and 10.0.0.1.", "😀 <EMAIL>\ufeff and <IP>."),
        (1, "nothing in 2026", "nothing in 2026"),
        (None, "+1.22.33.444 5 or +1 10.20.30.40", "<PHONE> or <PHONE>"),
        (3, "+1 555 0100 99x@b.org", "<PHONE><EMAIL>"),
        (4, f'key = "{secret}" 4111111111111111', 'key = "<SECRET>" <CARD>'),
        (5, None, None),
        (6, "", ""),
    ]
    docs = with_colliding_columns(documents(spark, [case[:2] for case in cases]))
    with recorded_plans() as plans:
        redacted_df = redact(docs)
    assert redacted_df.columns == docs.columns
    texts = [(row["doc_id"], row["text"]) for row in rows_of(redacted_df)]
    assert sorted(texts, key=str) == sorted(
        ((case[0], case[2]) for case in cases), key=str
    )
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(redacted_df)]),
    )


def test_redaction_handles_long_repetitive_text_and_many_spans(spark):
    repetitive_texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "+1" + "-" * 300_000,
        "1." * 9 + "a." * 150_000,
    ]
    rows = list(
        enumerate(
            ["é a@b.org" * 30_000, "a@" + "b." * 150_000 + "c", *repetitive_texts]
        )
    )
    texts = collect_by_key(redact(documents(spark, rows), SEEDS_ONLY), "doc_id", "text")
    assert [texts[0], texts[1]] == ["é <EMAIL>" * 30_000, "<EMAIL>"]
    assert [texts[doc_id] for doc_id in range(2, 6)] == repetitive_texts[:4]
    assert texts[6] == "<IP>.<IP>.1." + "a." * 150_000


def test_short_numbers_are_filtered_before_the_shuffle(spark, tmp_path):
    rng = random.Random(2)
    numeric_texts = [
        ", ".join(str(rng.randrange(10_000)) for _ in range(3000)) for _ in range(30)
    ]
    docs = documents(spark, enumerate(f"{text}, a@b.org" for text in numeric_texts))
    with logged_tasks(spark, tmp_path / "events") as tasks:
        spans = collect_by_key(find_personal_data(docs), "doc_id", "spans")
    assert [
        [span["start"] for span in spans[doc_id]]
        for doc_id in range(len(numeric_texts))
    ] == [[len(text) + 2] for text in numeric_texts]
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    assert shuffle_bytes < sum(map(len, numeric_texts)) / 10


def test_candidates_match_reference_pattern(spark):
    rng = random.Random(6)
    rows = [
        (doc_id, "".join(rng.choices("11122  ab@.-/,é", k=30)))
        for doc_id in range(3000)
    ]
    matches = regexp_extract_all("text", lit(CANDIDATE.pattern), 0)
    candidates_df = documents(spark, rows).withColumn(
        "found", F.filter(matches, CANDIDATE.accepts)
    )
    assert collect_by_key(candidates_df, "doc_id", "found") == {
        doc_id: re.findall(brute_force.CANDIDATE_PATTERN, text) for doc_id, text in rows
    }


def test_empty_input(spark):
    assert rows_of(find_personal_data(documents(spark, []))) == []


def test_sample_corpus(spark, sample_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in rows_of(queries.personal_data_spans(spark, sample_dir))
    }
    for doc in read_table(sample_dir, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], brute_force.find_pii_spans(doc["text"])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row["base_sha256"] == sha256(serialized_spans.encode()).hexdigest()
        assert row["spans"].startswith(serialized_spans)
        assert row["spans"] == serialized_spans or "token = " in doc["text"].lower()
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
