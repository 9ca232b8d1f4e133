import random
import re

import pytest
from pyspark.sql.functions import expr

from riskloom.llm import queries
from riskloom.llm.decontamination import (
    ContainmentConfig,
    find_contained_items,
    build_contamination_report,
    drop_contaminated,
    summarise_item_leaks,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    get_physical_plan,
    generate_prose,
    recorded_plans,
    with_colliding_columns,
)
from tests.support import collect_by_key, make_df, logged_tasks, read_table, rows_of


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id long, text string", *items)


@pytest.mark.parametrize(
    "settings",
    [ContainmentConfig(), ContainmentConfig(threshold=0.5, broadcast_rows=0)],
)
def test_containment_matches_brute_force_around_threshold(
    spark, settings, cluster_plans
):
    rng = random.Random(3)
    items = [
        (size, generate_prose(100 + size, size))
        for size in (1, 2, 3, 4, 5, 6, 9, 14, 19, 20, 21, 37, 300)
    ]
    rows = edge_case_documents()
    for doc_id in range(100, 500):
        words = rng.choice(items)[1].split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.5, 1.1))])
        rows.append(
            (
                doc_id,
                f"{generate_prose(doc_id + 1000, rng.choice([0, 30, 900]))}\n{excerpt.upper()}!",
            )
        )
    items += [(400, None), (401, ""), (None, items[8][1]), items[9]]

    docs = documents(spark, rows)
    benchmark = make_benchmark_df(spark, items)
    matches_df = find_contained_items(
        with_colliding_columns(docs), with_colliding_columns(benchmark), settings
    )
    pairs = [
        ((row["doc_id"], row["item_id"]), row["containment"])
        for row in rows_of(matches_df)
    ]
    expected = brute_force.containment_scores(rows, items, settings.threshold)
    assert dict(pairs) == expected and len(pairs) == len(expected)
    assert settings.threshold in expected.values()


def test_rows_sharing_an_id_are_checked_independently_without_python_udfs(spark):
    item = generate_prose(1, 20)
    clean_text = generate_prose(2, 50)
    rows = [
        (1, item),
        (1, item),
        (1, clean_text),
        (None, f"{generate_prose(3, 20_000)} {item}"),
        (None, None),
    ]
    docs = with_colliding_columns(documents(spark, rows))
    benchmark = make_benchmark_df(spark, [(8, item), (7, item)])
    with recorded_plans() as plans:
        clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert collect_by_key(clean_df, "doc_id", "text") == {1: clean_text, None: None}
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(clean_df)]),
    )

    report = [
        tuple(row.values())
        for row in rows_of(build_contamination_report(docs, benchmark))
    ]
    assert (
        report.count((1, True, 2, 7, 1.0)) == 2 and (1, False, 0, None, None) in report
    )


def test_finds_items_in_unspaced_scripts(spark):
    # These sentences are synthetic test data.
    chinese = "小明有三个苹果又买了五个现在一共有几个"
    japanese = "りんごをみっつかうといくらになりますか"
    rows = [
        (1, f"请回答{chinese}答案是八"),
        (2, f"では{japanese}とたずねた"),
        (3, chinese[:9]),
    ]
    benchmark = make_benchmark_df(spark, [(7, chinese), (8, japanese)])
    matches_df = find_contained_items(documents(spark, rows), benchmark)
    assert collect_by_key(matches_df, "doc_id", "item_id", "containment") == {
        1: (7, 1.0),
        2: (8, 1.0),
    }


def test_finds_short_and_unspaced_items_in_long_documents(spark):
    # These questions are synthetic test data.
    thai = "เมืองหลวงของประเทศไทยชื่ออะไร"
    khmer = "តើរាជធានីនៃប្រទេសកម្ពុជាឈ្មោះអ្វី"
    items = list(enumerate(["Quokka", "Blue whale?", thai, khmer, "ชื่อ", "水"]))
    rows = [
        (i, f"{generate_prose(i, 3000)} {item} {generate_prose(-i, 3000)}")
        for i, item in items
    ]
    rows += [
        (10, f"คำถามคือ{thai}ครับ"),
        (11, f"{thai[:14]} {thai[14:]}"),
        (12, thai[:14]),
    ]
    rows += [(13, "quokkas like a whale, blue")]
    matches_df = find_contained_items(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    pairs = {
        (row["doc_id"], row["item_id"]): row["containment"]
        for row in rows_of(matches_df)
    }
    assert pairs == brute_force.containment_scores(rows, items, 0.8)
    assert {(i, i) for i, _ in items} | {(10, 2), (11, 2)} <= pairs.keys()
    assert not {doc_id for doc_id, _ in pairs} & {12, 13}


def test_common_phrases_can_be_exempted(spark):
    question = generate_prose("item", 20)
    rows = [
        (i, f"We like none of these ideas. {generate_prose(i, 30)}") for i in range(9)
    ]
    docs = documents(spark, [*rows, (9, question), (10, "a blue whale")])
    benchmark = make_benchmark_df(
        spark, enumerate(["None of these", question, "Blue whale", None])
    )
    assert collect_by_key(
        summarise_item_leaks(docs, benchmark), "item_id", "words", "documents"
    ) == {0: (3, 9), 1: (20, 1), 2: (2, 1), 3: (0, 0)}
    clean_df = drop_contaminated(
        docs, benchmark, excused=expr("words < 5 AND documents > 5")
    )
    assert collect_by_key(clean_df, "doc_id", "text") == dict(rows)


def test_text_is_not_shuffled_when_candidates_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, cluster_plans
):
    monkeypatch.setattr("riskloom.llm.documents.BROADCAST_ROWS", 20)
    item = generate_prose("item", 12)
    rows = [(i, f"{generate_prose(i, 5000)} {item * (i % 2)}") for i in range(60)]
    docs = documents(spark, rows)
    benchmark = make_benchmark_df(spark, [(1, item)])
    with logged_tasks(spark, tmp_path / "events") as tasks:
        report = build_contamination_report(
            docs, benchmark, ContainmentConfig(broadcast_rows=20)
        )
        flags = collect_by_key(report, "doc_id", "contaminated")
    assert flags == {i: i % 2 == 1 for i, _ in rows}
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    assert shuffle_bytes < sum(len(text) for _, text in rows) / 10


def test_benchmark_too_large_to_broadcast_shuffles_few_shingles(
    spark, tmp_path, cluster_plans
):
    items = [(i, generate_prose(f"item {i}", 30)) for i in range(10)]
    rows = [(i, generate_prose(i, 5000)) for i in range(10, 60)]
    rows += [(i, f"{generate_prose(i, 5000)} {item}") for i, item in items]
    docs = documents(spark, rows)
    benchmark = make_benchmark_df(spark, items)
    with logged_tasks(spark, tmp_path / "events") as tasks:
        matches_df = find_contained_items(
            docs, benchmark, ContainmentConfig(broadcast_rows=20)
        )
        assert collect_by_key(matches_df, "doc_id", "item_id") == {
            i: i for i, _ in items
        }
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    assert shuffle_bytes < sum(len(text) for _, text in rows) / 10


def test_empty_tables(spark):
    rows = [(1, generate_prose(1, 20))]
    assert (
        rows_of(
            build_contamination_report(
                documents(spark, []), make_benchmark_df(spark, rows)
            )
        )
        == []
    )
    assert (
        drop_contaminated(documents(spark, rows), make_benchmark_df(spark, [])).count()
        == 1
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_table(sample_dir, "documents")]
    items = [
        (item["item_id"], item["text"]) for item in read_table(sample_dir, "benchmark")
    ]
    contaminated_ids = {
        doc_id for doc_id, _ in brute_force.containment_scores(docs, items, 0.8)
    }
    flags = collect_by_key(
        queries.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
    )
    assert contaminated_ids and flags == {
        doc_id: doc_id in contaminated_ids for doc_id, _ in docs
    }
