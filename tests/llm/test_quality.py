import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, format_string, when

from riskloom.llm.documents import read_table
from riskloom.llm.quality import QualityRules, drop_low_quality, score_quality
from riskloom.llm.text_classifier import extract_features
from riskloom.llm.urls import extract_host, extract_section
from tests.llm import brute_force
from tests.llm.corpus import (
    edge_case_documents,
    measure_peak_memory,
    generate_prose,
    with_colliding_columns,
)
from tests.support import (
    TINY_PARTITIONS_CONF,
    collect_by_key,
    make_df,
    logged_tasks,
    rows_of,
    session_settings,
)

DOCS = "doc_id long, text string, url string"
LABELS = "doc_id long, quality int"


def site_columns():
    return {"host": extract_host(col("url")), "path": extract_section(col("url"))}


def test_held_out_accuracy(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    rules = QualityRules(training_rows=200)
    scores = score_quality(
        docs, labels.where(~is_held_out), col("source"), col("lang"), rules
    )
    predictions = collect_by_key(scores, "doc_id", "keep")
    true_labels = collect_by_key(labels.where(is_held_out), "doc_id", "quality")
    assert len(predictions) == docs.count()
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        is_correct = [
            predictions[doc_id] == label
            for doc_id in true_labels
            if true_labels[doc_id] == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_site_rates_score_identical_texts_and_sparse_sites_shrink_to_prior(
    spark, cluster_plans
):
    labels_by_url = {f"http://good{i}.test/a/": [1] * 38 + [0] * 2 for i in range(5)}
    labels_by_url |= {f"http://fair{i}.test/a/": [1] * 24 + [0] * 16 for i in range(5)}
    labels_by_url["http://bad.test/a/"] = [0] * 36 + [1] * 4
    labels_by_url["http://sparse.test/a/"] = [0]
    labels_by_url["http://GOOD0.test:80/spam/"] = [0] * 20
    labels_by_url["http://new.test/a/"] = []
    labelled_urls = [
        (url, label) for url, labels in labels_by_url.items() for label in labels
    ]
    rows = [
        (doc_id, "all the same", url) for doc_id, (url, _) in enumerate(labelled_urls)
    ]
    rows += [(-i, "all the same", url) for i, url in enumerate(labels_by_url, start=1)]
    labels = make_df(
        spark,
        LABELS,
        *((doc_id, label) for doc_id, (_, label) in enumerate(labelled_urls)),
    )

    scores = score_quality(make_df(spark, DOCS, *rows), labels, **site_columns()).where(
        "doc_id < 0"
    )
    score_by_site = {
        (row["host"], row["path"]): row["quality_score"] for row in rows_of(scores)
    }
    global_rate = sum(label for _, label in labelled_urls) / len(labelled_urls)
    assert score_by_site["new.test", "a"] == pytest.approx(global_rate, abs=0.01)
    assert (
        score_by_site["bad.test", "a"]
        < 0.2
        < 0.4
        < score_by_site["sparse.test", "a"]
        < global_rate
    )
    assert (
        score_by_site["good0.test", "spam"]
        < 0.5
        < 0.8
        < score_by_site["good0.test", "a"]
    )


def test_rates_and_scores_match_reference_hierarchical_model(spark):
    rng, rows, labels_by_id = random.Random(8), [], {}
    for host in range(25):
        host_rate = rng.betavariate(2, 2)
        for path in range(rng.randint(1, 4)):
            path_rate = rng.betavariate(6 * host_rate, 6 - 6 * host_rate)
            for _ in range(rng.choice([1, 3, 30])):
                is_good = rng.random() < path_rate
                text = (
                    "Plain words." if rng.random() < 0.35 + 0.3 * is_good else "BUY $$$"
                )
                if rng.random() < 0.7:
                    labels_by_id[len(rows)] = int(is_good)
                rows.append((len(rows), text, f"http://{host}.test/{path}/"))

    input_dfs = make_df(spark, DOCS, *rows), make_df(
        spark, LABELS, *labels_by_id.items()
    )
    scored_rows = rows_of(score_quality(*input_dfs, **site_columns()))
    actual = [
        (row["host_rate"], row["path_rate"], row["quality_score"])
        for row in scored_rows
    ]
    assert actual == list(
        map(pytest.approx, brute_force.site_scores(scored_rows, labels_by_id))
    )
    assert (
        sum(row["keep"] != (row["text_score"] >= 0.5) for row in scored_rows)
        > len(rows) / 10
    )


def test_chunked_feature_extraction_matches_unchunked_with_bounded_memory(monkeypatch):
    lines = (f"{generate_prose(i % 50, 300)}\r\n" for i in range(100))
    texts = pa.array(["".join(lines).encode() * 50])
    features, peak_bytes = measure_peak_memory(lambda: extract_features(texts))
    monkeypatch.setattr("riskloom.llm.text_classifier._STRETCH_BYTES", texts.nbytes)
    assert (features == extract_features(texts)).all() and peak_bytes < 4 * texts.nbytes


def test_edge_case_rows(spark):
    good_rows = [
        (doc_id, generate_prose(doc_id, 20 + doc_id % 200), None)
        for doc_id in range(100, 160)
    ]
    spam_rows = [
        (doc_id, "BUY!!! $$$ " * (doc_id - 195), "not a url")
        for doc_id in range(200, 230)
    ]
    edge_case_rows = [(doc_id, text, "") for doc_id, text in edge_case_documents()]
    null_or_duplicate_id_rows = [
        (None, generate_prose(7, 90), None),
        (None, "BUY!!! $$$ " * 9, None),
        (100, "BUY!!! $$$ " * 9, None),
    ]
    docs = with_colliding_columns(
        make_df(
            spark,
            DOCS,
            *good_rows,
            good_rows[1],
            *spam_rows,
            *edge_case_rows,
            *null_or_duplicate_id_rows,
        )
    )
    label_rows = [
        *((row[0], 1) for row in good_rows[1:]),
        *((row[0], 0) for row in spam_rows),
        (None, 1),
        (5, None),
        (101, 1),
    ]
    filtered_df = drop_low_quality(
        docs,
        with_colliding_columns(make_df(spark, LABELS, *label_rows)),
        **site_columns(),
    )
    texts = [row["text"] for row in rows_of(filtered_df)]
    assert filtered_df.columns == docs.columns
    assert {row[1] for row in good_rows} | {
        generate_prose(7, 90),
        generate_prose(1, 30_000),
    } <= set(texts)
    assert texts.count(good_rows[1][1]) == 2
    assert all(text and text.strip() and "BUY" not in text for text in texts)


def test_null_ids_do_not_cause_shuffle_skew(spark, tmp_path, cluster_plans):
    docs = spark.range(0, 9000, numPartitions=8).select(
        when(col("id") % 3 > 0, col("id")).alias("doc_id"),
        col("id").cast("string").alias("text"),
        format_string("http://%d.test/", "id").alias("url"),
    )
    labels = make_df(spark, LABELS, (1, 1), (2, 0))
    with session_settings(spark, TINY_PARTITIONS_CONF), logged_tasks(
        spark, tmp_path / "log"
    ) as tasks:
        assert len(rows_of(score_quality(docs, labels, **site_columns()))) == 9000
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 2000
    )


def test_empty_tables(spark):
    docs = make_df(spark, DOCS, (1, "a", None), (2, "b", None))
    empty_labels = make_df(spark, LABELS)
    scores = collect_by_key(
        score_quality(docs, empty_labels, **site_columns()),
        "doc_id",
        "quality_score",
        "keep",
    )
    assert scores == {1: (0.5, True), 2: (0.5, True)}
    assert (
        rows_of(
            score_quality(
                make_df(spark, DOCS), make_df(spark, LABELS, (1, 1)), **site_columns()
            )
        )
        == []
    )
