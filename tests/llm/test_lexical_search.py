import random
from unittest.mock import Mock

import pyarrow as pa
import pytest

from riskloom.llm.lexical_search import BM25Config, _count_terms, rank_documents
from tests.llm.brute_force import bm25_rankings
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    measure_peak_memory,
    generate_prose,
    shuffle_write_bytes,
    with_colliding_columns,
)
from tests.support import make_df, logged_tasks, rows_of, session_settings


def collect_rankings(spark, docs, items, config=BM25Config(), tasks=3):
    items_df = with_colliding_columns(
        make_df(spark, "item_id long, text string", *items)
    )
    docs_df = with_colliding_columns(documents(spark, docs)).repartition(tasks)
    rows = rows_of(rank_documents(docs_df, items_df, config))
    return sorted((tuple(row.values()) for row in rows), key=str)


def test_score_matches_hand_computed_value(spark):
    # N = 2 documents and L = 6 terms in total. The IDF weight of "red" is floor(1000 ln 2) = 693,
    # and the first document's length norm is m = 108.
    docs = [(1, "Red, RED fox_den"), (2, "grey wolf"), (3, "?!")]
    assert collect_rankings(spark, docs, [(9, "red red sky")]) == [
        (9, 1, 1, 2 * 693 * (2 * 10**9 // 3296))
    ]


@pytest.mark.parametrize("index_bytes", [1 << 24, 4000], ids=["one index", "several"])
def test_rankings_match_brute_force(spark, index_bytes):
    rng = random.Random(2)
    texts = [
        generate_prose(rng.randrange(150), rng.choice([5, 40, 40, 300]))
        for _ in range(400)
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    items = [(i, generate_prose(i * 9, rng.randint(1, 25))) for i in range(20)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        actual = collect_rankings(
            spark, docs, items, BM25Config(top=5, index_bytes=index_bytes)
        )
    assert actual == bm25_rankings(docs, items, 5)


def test_ties_break_by_smallest_id_regardless_of_input_order(spark):
    ids = [None, 2**63 - 1, *range(40, 0, -1), -(2**63)]
    docs = [(doc_id, "same words") for doc_id in ids] + [
        (None, "rare"),
        (2**63 - 1, "rare"),
    ]
    items = [(1, "words"), (2, "rare")]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert collect_rankings(
            spark, docs, items, BM25Config(top=3), tasks=1
        ) == bm25_rankings(docs, items, 3)


def test_edge_case_documents_and_items(spark, cluster_plans):
    docs = [
        *edge_case_documents(),
        (None, "one ÜNÏ"),
        (1, "two words"),
        (1, "two words"),
    ]
    items = [
        (1, None),
        (2, ""),
        (3, "unheard"),
        (None, "ONE Ünï 字字 x"),
        (4, "two"),
        (4, "two"),
    ]
    items += [(4, "it's z"), (5, generate_prose(2, 60))]
    assert collect_rankings(spark, docs, items) == bm25_rankings(docs, items, 20)


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_input_returns_no_rows(spark, docs, items):
    assert collect_rankings(spark, docs, items) == []


def test_text_and_terms_are_not_shuffled(spark, tmp_path):
    docs = [(i, generate_prose(i, 400)) for i in range(1500)]
    items_df = make_df(
        spark,
        "item_id long, text string",
        *((i, generate_prose(i, 20)) for i in range(5)),
    )
    with logged_tasks(spark, tmp_path / "log") as tasks:
        assert rank_documents(documents(spark, docs), items_df).count() == 100
    assert shuffle_write_bytes(tasks) < sum(len(text) for _, text in docs) / 50


def test_count_terms_uses_little_memory_on_long_text():
    texts = pa.array(["Alpha, beta and gamma. " * 1_000_000])
    columns, peak_bytes = measure_peak_memory(
        lambda: _count_terms(Mock(value={b"alpha": 0, b"and": 1}), texts)
    )
    assert [column[0].as_py() for column in columns] == [
        4_000_000,
        [0, 1],
        [1_000_000] * 2,
    ]
    assert peak_bytes < texts.nbytes
