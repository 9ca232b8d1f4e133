"""The email address in this module is synthetic test data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskloom.llm.packing import PackingConfig
from riskloom.sources.stored import SnapshotTable
from tests.llm.brute_force import assert_packs_every_id_once
from tests.llm.corpus import (
    edge_case_documents,
    generate_prose,
    shuffle_write_bytes,
    with_colliding_columns,
)
from tests.support import (
    collect_by_key,
    make_df,
    logged_tasks,
    rows_of,
    stopping_at_write,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_prose("item", 25)
CLEAN_DOCS = {doc_id: generate_prose(doc_id, 40 + 20 * doc_id) for doc_id in range(40)}
LOW_QUALITY_DOCS = {doc_id: "BUY!!! $$$ " * (doc_id - 90) for doc_id in range(100, 120)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[5], 201: CLEAN_DOCS[39].replace(" ", "  ", 1)}
CONTAMINATED_DOCS = {
    300: f"{generate_prose(300, 200)} {BENCHMARK_ITEM} {generate_prose(301, 200)}"
}
PII_DOCS = {400: f"{generate_prose(400, 90)} kim@example.com {generate_prose(401, 90)}"}


@pytest.fixture
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS
    )
    tables = {
        "documents": [
            {
                "doc_id": doc_id,
                "text": text,
                "lang": "en",
                "source": "web",
                "n_chars": len(text),
            }
            for doc_id, text in texts.items()
        ],
        "labels": [
            {"doc_id": doc_id, "quality": int(doc_id in CLEAN_DOCS)}
            for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
            if doc_id % 2
        ],
        "benchmark": [{"item_id": 1, "text": BENCHMARK_ITEM}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_applies_every_stage_and_resumes_interrupted_run(
    spark, corpus_dir, tmp_path, encode
):
    with stopping_at_write(3):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    packed_rows = rows_of(corpus_pipeline.run(spark, corpus_dir, str(tmp_path)))

    final_texts = CLEAN_DOCS | {
        400: PII_DOCS[400].replace("kim@example.com", "<EMAIL>")
    }
    for stage_name, expected_texts in {
        "quality": CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS,
        "near_dedup": CLEAN_DOCS | CONTAMINATED_DOCS | PII_DOCS,
        "decontamination": CLEAN_DOCS | PII_DOCS,
        "pii": final_texts,
    }.items():
        table = SnapshotTable(spark, f"{tmp_path}/{stage_name}")
        stored = collect_by_key(table.read(), "doc_id", "text", "n_chars")
        assert stored == {
            doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
        }
        assert len(table.writes()) == 1
    token_ids = {doc_id: [*encode(text).ids, 1] for doc_id, text in final_texts.items()}
    assert_packs_every_id_once(packed_rows, token_ids, 2048)


def test_changed_input_invalidates_checkpoint(spark, corpus_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("clean", corpus_pipeline.decontaminate)]
    )

    def run_and_get_dropped_ids():
        retained_docs = collect_by_key(
            corpus_pipeline.run(spark, corpus_dir, str(tmp_path)), "doc_id", "text"
        )
        return (CLEAN_DOCS | CONTAMINATED_DOCS).keys() - retained_docs.keys()

    assert run_and_get_dropped_ids() == {300}
    updated_benchmark = pa.Table.from_pylist([{"item_id": 1, "text": CLEAN_DOCS[0]}])
    pq.write_table(updated_benchmark, f"{corpus_dir}/benchmark.parquet")
    assert run_and_get_dropped_ids() == run_and_get_dropped_ids() == {0}
    assert len(SnapshotTable(spark, f"{tmp_path}/clean").writes()) == 2


def test_tokenizer_or_packing_config_change_reruns_only_packing(
    spark, corpus_dir, tmp_path, monkeypatch, word_vocabulary
):
    stages = [("copy", lambda spark, docs, sf_dir: docs), corpus_pipeline.STAGES[-1]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    def run_and_get_length_stats():
        packed_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
        return packed_df.selectExpr("sum(length)", "max(length)").first()

    first_stats = run_and_get_length_stats()
    monkeypatch.setattr(corpus_pipeline.Vocabulary, "load", lambda: word_vocabulary)
    second_stats = run_and_get_length_stats()
    monkeypatch.setitem(
        corpus_pipeline.STAGE_SETTINGS, "packing", PackingConfig(capacity=100)
    )
    assert first_stats[0] != second_stats[0] and run_and_get_length_stats() == (
        second_stats[0],
        100,
    )
    assert len(SnapshotTable(spark, f"{tmp_path}/copy").writes()) == 1


def test_text_is_not_shuffled_when_broadcast_is_disabled(
    spark, corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("riskloom.llm.documents.BROADCAST_ROWS", 0)
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    rows += [
        rows[0] | {"doc_id": doc_id, "text": generate_prose(doc_id, 4000)}
        for doc_id in range(1000, 1200)
    ]
    pq.write_table(pa.Table.from_pylist(rows), f"{corpus_dir}/documents.parquet")
    with logged_tasks(spark, tmp_path / "log") as tasks:
        packed_df = corpus_pipeline.run(spark, corpus_dir)
    retained_ids = {row["doc_id"] for row in rows_of(packed_df.select("doc_id"))}
    assert retained_ids == {*CLEAN_DOCS, *PII_DOCS, *range(1000, 1200)}
    assert shuffle_write_bytes(tasks) < sum(len(row["text"]) for row in rows) / 20


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    rows = [(doc_id, text, None, None, None) for doc_id, text in edge_case_documents()]
    valid_row = (77, generate_prose(77, 200), "en", "web", len(generate_prose(77, 200)))
    docs = with_colliding_columns(
        make_df(spark, DOCUMENTS_SCHEMA, *rows, *rows, (None,) * 5, valid_row)
    )
    result = stage(spark, docs, corpus_dir)
    assert 77 in {row["doc_id"] for row in rows_of(result)}
    assert name == "packing" or result.dtypes == docs.dtypes
    assert rows_of(stage(spark, make_df(spark, DOCUMENTS_SCHEMA), corpus_dir)) == []
