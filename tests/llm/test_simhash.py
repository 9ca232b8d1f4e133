import random
import tracemalloc

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.components import find_connected_components
from riskloom.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    near_duplicate_groups,
)
from riskloom.llm.vantage_tree import find_hamming_edges, assign_overlapping_shards
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_prose,
    with_colliding_columns,
)
from tests.support import collect_by_key, make_df, read_table, rows_of


def flip_random_bits(rng, value, num_bits, positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))


def make_fingerprint_df(spark, values):
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    return make_df(spark, "fingerprint long", *zip(signed))


def expected_groups(rows):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in rows}
    groups = brute_force.hamming_groups(fingerprints, 3)
    return {
        doc_id: (f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    }


@pytest.mark.parametrize(
    ("max_distance", "shard_size", "links_per_task"),
    [(3, 150, 10**6), (3, 10**6, 100), (4, 900, 10**6)],
)
def test_vantage_tree_components_match_all_pairs_reference(
    spark, max_distance, shard_size, links_per_task
):
    rng = random.Random(shard_size)
    random_values = [rng.getrandbits(64) for _ in range(900)]
    neighbors = [
        flip_random_bits(rng, value, rng.randint(2, 5)) for value in random_values
    ]
    dense_cluster = [
        flip_random_bits(rng, random_values[0], rng.randint(1, 6), range(28))
        for _ in range(700)
    ]
    chain = [0]
    for _ in range(100):
        chain.append(flip_random_bits(rng, chain[-1], max_distance))
    values = {*random_values, *neighbors, *dense_cluster, *chain, 2**64 - 1}

    edges = find_hamming_edges(
        make_fingerprint_df(spark, values), max_distance, shard_size
    )
    components = collect_by_key(
        find_connected_components(edges, links_per_task), "node", "component"
    )
    components, min_by_component = {
        node % 2**64: component % 2**64 for node, component in components.items()
    }, {}
    actual = {
        value: min_by_component.setdefault(components.get(value, value), value)
        for value in sorted(values)
    }
    assert actual == brute_force.hamming_groups(dict(zip(values, values)), max_distance)


def test_dense_cluster_is_sharded_without_quadratic_edge_count(spark):
    rng = random.Random(1)
    dense_cluster = {flip_random_bits(rng, 0, rng.randint(2, 8)) for _ in range(8000)}
    fingerprints = make_fingerprint_df(spark, dense_cluster)
    shard_sizes = [
        row["count"]
        for row in rows_of(
            assign_overlapping_shards(fingerprints, 3, 3000)
            .groupBy("tree", "shard")
            .count()
        )
    ]
    assert max(shard_sizes) <= 3000
    assert (
        find_hamming_edges(fingerprints, 3, 3000).count()
        < sum(shard_sizes)
        < 20 * len(dense_cluster)
    )


@pytest.mark.parametrize("stretch_bytes", [1, 7, 1000])
def test_fingerprint_is_independent_of_chunk_size(monkeypatch, stretch_bytes):
    monkeypatch.setattr("riskloom.llm.simhash._STRETCH_BYTES", stretch_bytes)
    for _, text in edge_case_documents():
        assert compute_fingerprint((text or "").encode(), 3) == brute_force.simhash(
            text
        )


def test_fingerprint_peak_memory_is_below_long_text_size():
    text = f"{generate_prose(1, 5000)} ".encode() * 150
    tracemalloc.start()
    try:
        compute_fingerprint(text, 3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(text)


def test_edge_case_documents(spark, cluster_plans):
    long_text = generate_prose(5, 3000)
    rows = [
        *edge_case_documents(),
        (40, long_text),
        (41, long_text.upper()),
        (42, long_text + " more"),
        (43, "TWO\twords"),
    ]
    groups = near_duplicate_groups(with_colliding_columns(documents(spark, rows)))
    actual = collect_by_key(groups, "doc_id", "fingerprint", "component_id")
    assert actual == expected_groups(rows)
    assert (actual[-1], actual[42][1], actual[43][1]) == (("0" * 16, -3), 40, 1)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_prose(seed, 80) for seed in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (2, b), (None, c), (None, d), (None, d)]
    docs = with_colliding_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_key(deduplicated_df, "text", "doc_id") == {
        a: 1,
        b: 2,
        c: None,
        d: None,
    }
    assert near_duplicate_groups(docs).count() == len(rows)


def test_empty_input(spark):
    assert rows_of(near_duplicate_groups(documents(spark, []))) == []


def test_sample_corpus(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_table(sample_dir, "documents")]
    groups = queries.simhash_groups(spark, sample_dir)
    assert collect_by_key(
        groups, "doc_id", "fingerprint", "component_id"
    ) == expected_groups(rows)
