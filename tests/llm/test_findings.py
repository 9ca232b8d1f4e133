import pytest
from pyspark.sql.functions import explode, expr, lit, split

from riskloom.llm.documents import BROADCAST_ROWS, row_key
from riskloom.llm.findings import join_findings
from riskloom.sources.workspace import materialized
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    generate_prose,
    shuffle_write_bytes,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_by_key, logged_tasks, rows_of

ROWS_OVER_BROADCAST_LIMIT = BROADCAST_ROWS + 1


def stored(df, path):
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def make_findings_df(docs):
    return materialized(
        docs.select(row_key().alias("row"), lit(7).alias("note")).distinct()
    )


@pytest.mark.parametrize(("entries", "shuffles"), [(1, False), (BROADCAST_ROWS, True)])
def test_text_is_shuffled_only_when_findings_exceed_broadcast_limit(
    spark, cluster_plans, entries, shuffles
):
    docs = with_colliding_columns(
        documents(spark, [(1, "a"), (1, "b"), (None, "c"), (None, None)])
    )
    findings = documents(spark, [(1, "a"), (None, None)]).select(row_key().alias("row"))
    unmatched_df = join_findings(docs, row_key(), findings, "anti", lit(entries))
    assert unmatched_df.columns == docs.columns and collect_by_key(
        unmatched_df, "doc_id", "text"
    ) == {1: "b", None: "c"}
    assert ("hashpartitioning" in get_physical_plan(unmatched_df)) == shuffles


@pytest.mark.parametrize("per_wave", [100, 2], ids=["one wave", "several"])
@pytest.mark.parametrize("how", ["anti", "semi", "left"])
def test_file_backed_text_is_not_shuffled(
    spark, cluster_plans, tmp_path, monkeypatch, how, per_wave
):
    monkeypatch.setattr("riskloom.llm.findings.BITMAPS_PER_WAVE", per_wave)
    rows = [(i, generate_prose(i, 500)) for i in range(600)] + [
        (None, None),
        (0, "a"),
    ] * 2
    source_df = with_colliding_columns(documents(spark, rows)).withColumn(
        "_metadata", lit("x")
    )
    docs = stored(source_df.repartition(5), tmp_path / "docs")
    findings = make_findings_df(docs.where("doc_id IS NULL OR doc_id % 20 = 0"))
    expected_df = join_findings(docs, row_key(), findings, how)

    with logged_tasks(spark, tmp_path / "log") as tasks:
        joined_df = join_findings(
            docs, row_key(), findings, how, ROWS_OVER_BROADCAST_LIMIT
        )
        actual = rows_of(joined_df)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(actual, rows_of(expected_df))
    assert shuffle_write_bytes(tasks) < sum(len(text or "") for _, text in rows) / 10


def test_bitmap_distinguishes_every_row_position_in_large_file(spark, tmp_path):
    source_df = spark.range(0, 70_000, 1, 1).selectExpr("id AS doc_id", "'' AS text")
    docs = stored(source_df, tmp_path / "docs").where("doc_id != 5")
    has_finding = expr("hash(doc_id) % 3 = 0 OR doc_id IN (0, 32767, 65536, 69999)")
    matched_df = join_findings(
        docs,
        row_key(),
        make_findings_df(docs.where(has_finding)),
        "semi",
        ROWS_OVER_BROADCAST_LIMIT,
    )
    assert collect_by_key(matched_df, "doc_id", "text") == collect_by_key(
        docs.where(has_finding), "doc_id", "text"
    )


def test_distinguishes_rows_with_same_file_position(spark, tmp_path):
    source_df = stored(documents(spark, [(1, "a b")]), tmp_path / "docs")
    docs = source_df.withColumn("text", explode(split("text", " ")))
    unmatched_df = join_findings(
        docs,
        row_key(),
        make_findings_df(docs.where("text = 'a'")),
        "anti",
        ROWS_OVER_BROADCAST_LIMIT,
    )
    assert collect_by_key(unmatched_df, "doc_id", "text") == {1: "b"}
