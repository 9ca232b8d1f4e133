from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from riskloom.llm import queries
from riskloom.llm.files import creating
from riskloom.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from riskloom.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_prose,
    with_colliding_columns,
)
from tests.support import collect_by_key, make_df, logged_tasks, read_table, rows_of


@pytest.mark.parametrize("keys", [0, 1, 2, 3, 4, 7, 100, 50_000])
def test_hash_is_minimal_and_perfect(keys):
    hashes, fingerprints = np.random.default_rng(keys).integers(
        2**64, size=(2, keys), dtype="u8"
    )
    pilots = find_pilots(hashes, fingerprints)
    slots = compute_slots(fingerprints, pilots[compute_buckets(hashes, keys)], keys)
    assert sorted(slots) == list(range(keys))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.ones(2, np.uint64), np.ones(2, np.uint64))


def test_edge_case_documents_round_trip_by_key(
    spark, vocabulary, encode, tmp_path, cluster_plans
):
    rows = edge_case_documents() + [
        (i * 7, generate_prose(i, i)) for i in range(10, 90)
    ]
    null_or_duplicate_key_rows = [
        (None, "no key"),
        rows[5],
        (70, "~ the greater text of a shared key"),
    ]
    docs = with_colliding_columns(
        documents(spark, null_or_duplicate_key_rows + rows[::-1])
    )
    write_token_store(docs, f"{tmp_path}/a store", vocabulary, keys_per_index_file=8)

    store = TokenStore.open(f"{tmp_path}/a store")
    expected = {key: [*encode(text).ids, 2] for key, text in rows}
    assert {key: store.get(key).tolist() for key in expected} == expected
    assert [store.get(key) for key in range(1000, 1100)] == [None] * 100

    shards = sorted((tmp_path / "a store" / "shards").iterdir())
    token_stream = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert len(shards) > 1 and token_stream.tolist() == sum(expected.values(), [])

    start_offsets = accumulate(map(len, expected.values()), initial=0)
    fetched_df = store.fetch(
        docs.unionByName(spark.range(1000, 1100).toDF("doc_id"), True)
    )
    assert collect_by_key(fetched_df, "doc_id", "start", "n_tokens", "ids") == {
        key: (start, len(ids), np.array(ids, "<u4").tobytes())
        for (key, ids), start in zip(expected.items(), start_offsets)
    }


def test_string_keys_32_bit_token_ids_and_shard_rollover(
    spark, vocabulary, encode, tmp_path
):
    rows = [("a", "x " * 300_000), ("é", "y " * 300_000), ("字", "short")]
    docs = make_df(spark, "doc_id string, text string", *rows)
    store = write_token_store(
        docs, f"{tmp_path}/store", vocabulary, end_id=70_000, shard_tokens=9
    )
    assert len(list((tmp_path / "store" / "shards").iterdir())) == 3
    assert store.get("字").tolist() == [*encode("short").ids, 70_000]
    assert collect_by_key(store.fetch(docs), "doc_id", "start") == {
        "a": 0,
        "é": 300_002,
        "字": 600_004,
    }


def test_hot_key_does_not_cause_shuffle_skew(
    spark, vocabulary, encode, tmp_path, cluster_plans
):
    skewed_key = when(col("id") % 2 == 0, -1).otherwise(col("id"))
    docs = spark.range(8000).select(
        skewed_key.alias("doc_id"), col("id").cast("string").alias("text")
    )
    with logged_tasks(spark, tmp_path / "events") as tasks:
        store = write_token_store(
            docs, f"{tmp_path}/store", vocabulary, keys_per_index_file=100
        )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 2000
    )
    assert store.get(-1).tolist() == [*encode("0").ids, 2]
    assert store.fetch(docs).count() == 4001


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, vocabulary, tmp_path):
    store = write_token_store(documents(spark, []), f"{tmp_path}/store", vocabulary)
    assert store.get(1) is None
    assert rows_of(store.fetch(documents(spark, [(1, "")]))) == []
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), f"{tmp_path}/store", vocabulary)


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(ConnectionError), creating(f"{tmp_path}/shard") as file:
        file.write(b"half")
        raise ConnectionError
    assert not (tmp_path / "shard").exists()
    for _ in range(2):
        with creating(f"{tmp_path}/shard") as file:
            file.write(b"whole")
    assert (tmp_path / "shard").read_bytes() == b"whole"


def test_sample_corpus(spark, sample_dir, encode):
    docs = sorted(read_table(sample_dir, "documents"), key=lambda doc: doc["doc_id"])
    ids_per_doc = [np.array([*encode(doc["text"]).ids, 2], "<u4") for doc in docs]
    stored_df = queries.stored_token_ids(spark, sample_dir)
    assert collect_by_key(stored_df, "doc_id", "start", "n_tokens", "ids_crc32") == {
        doc["doc_id"]: (start, len(token_ids), crc32(token_ids))
        for doc, token_ids, start in zip(
            docs, ids_per_doc, accumulate(map(len, ids_per_doc), initial=0)
        )
    }
