"""Test the generic operators against brute-force results, using cluster-style query plans."""

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    spark_partition_id,
    when,
    xxhash64,
)

from riskloom.operators import similarity
from riskloom.operators.graphs import bipartite_page_rank, connected_components
from riskloom.operators.joins import lookup_join
from riskloom.operators.quantiles import exact_medians
from riskloom.operators.ranking import add_row_number, get_top_k_per_group
from riskloom.operators.reshape import repeat_rows
from riskloom.operators.sequences import with_running_totals_and_lags
from riskloom.operators.similarity import match_earlier_sets
from tests import brute_force
from tests.support import (
    TINY_PARTITIONS_CONF,
    collect_by_key,
    get_final_plan,
    make_df,
    session_settings,
)

pytestmark = pytest.mark.usefixtures("cluster_plans")


@pytest.fixture
def dice():
    return random.Random(11)


@pytest.fixture
def skewed_rows(dice):
    """Return (key, unique step, nullable value) rows, with about half of them on one hot key."""
    keys = ["hot"] * 12 + [None] * 4 + list("abcdefgz")
    values = [*range(30), *[None] * 30]
    return [(dice.choice(keys), step, dice.choice(values)) for step in range(600)]


def test_lookup_join_does_not_match_null_keys(spark):
    df = make_df(spark, "id int, key string", (1, "a"), (2, None), (3, ""), (4, "b"))
    lookup_df = make_df(spark, "key string, value int", ("a", 10), (None, 20), ("", 30))
    assert collect_by_key(lookup_join(df, lookup_df, "key"), "id", "value") == {
        1: 10,
        2: None,
        3: 30,
        4: None,
    }
    assert set(collect_by_key(lookup_join(df, lookup_df, "key", "anti"), "id")) == {
        2,
        4,
    }


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            make_df(spark, "key int", (1,)), make_df(spark, "key bigint", (1,)), "key"
        )


@pytest.mark.parametrize("partitions", ["32", "2100"])
def test_lookup_join_enables_skew_handling_unlike_plain_join(spark, partitions):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 997).alias("key")
    df = spark.range(0, 30_000, 1, 16).select(key, xxhash64("id").alias("payload"))
    counts_df = df.groupBy("key").count()
    with session_settings(
        spark, {**TINY_PARTITIONS_CONF, "spark.sql.shuffle.partitions": partitions}
    ):
        assert "skew=true" not in get_final_plan(df.join(counts_df, "key", "left"))
        assert "skew=true" in get_final_plan(lookup_join(df, counts_df, "key"))


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    df = make_df(spark, "id int, times bigint", (1, 1), (2, 10_000), (3, 50_001))
    repeated_df = repeat_rows(df, "times").withColumn("task", spark_partition_id())
    counts_df = repeated_df.groupBy("id").agg(count("*"), count_distinct("task"))
    assert collect_by_key(counts_df, *counts_df.columns) == {
        1: (1, 1),
        2: (10_000, 1),
        3: (50_001, 6),
    }


def test_add_row_number(spark, skewed_rows):
    df = make_df(spark, "key string, step int, value int", *skewed_rows)
    numbered_df = add_row_number(df, [desc("value"), "step"])
    expected = sorted(
        skewed_rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[1])
    )
    assert [tuple(row) for row in numbered_df.collect()] == [
        (position, *row) for position, row in enumerate(expected, start=1)
    ]


def test_get_top_k_per_group(spark, skewed_rows):
    df = make_df(
        spark, "key string, step int, value int", *skewed_rows, ("lone", 600, 1)
    )
    groups = defaultdict(list, lone=[600])
    for key, step, _ in skewed_rows:
        groups[key].append(step)
    top_df = get_top_k_per_group(df, ["key"], [desc("step")], 4, spread_by="step")
    assert collect_by_key(top_df, "step", "position", "group_size") == {
        step: (position, len(steps))
        for steps in groups.values()
        for position, step in enumerate(steps[::-1][:4], start=1)
    }


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_and_lags_carry_across_range_partitions(
    spark, skewed_rows, keys
):
    # Non-null marks are sparse, so some range partitions have none and must forward an earlier one.
    marked_rows = [
        (key, step, value or 0, None if step % 97 else step)
        for key, step, value in skewed_rows
    ]
    totals, last_marks, expected = Counter(), {}, {}
    for key, step, amount, mark in marked_rows:
        key = key if keys else ""
        totals[key] += amount
        expected[step] = (totals[key], last_marks.get(key))
        if mark is not None:
            last_marks[key] = mark
    df = make_df(spark, "key string, step int, amount int, mark int", *marked_rows)
    result_df = with_running_totals_and_lags(
        df, keys, ["step"], {"total": "amount"}, {"last_mark": "mark"}
    )
    assert collect_by_key(result_df, "step", "total", "last_mark") == expected


def test_exact_medians(spark, skewed_rows):
    pairs = [(key, value) for key, _, value in skewed_rows if key]
    pairs += [("one", 4), ("two", 1), ("two", 2), ("none", None)]
    values = defaultdict(list)
    for key, value in pairs:
        if value is not None:
            values[key].append(value)
    medians_df = exact_medians(
        make_df(spark, "key string, value int", *pairs), "key", "value"
    )
    assert collect_by_key(medians_df, "key", "median") == {
        k: statistics.median(v) for k, v in values.items()
    }


def test_connected_components_on_long_chain_star_and_edge_cases(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1100)]
    edge_cases = [(2000, 2001), (2001, 2000), (3000, 3000), (4000, None)]
    components_df = connected_components(
        make_df(spark, "a int, b int", *chain, *star, *edge_cases)
    )
    members = defaultdict(set)
    for node, component in collect_by_key(components_df, "node", "component").items():
        members[component].add(node)
    expected = [set(range(301)), set(range(1000, 1100)), {2000, 2001}]
    assert sorted(members.values(), key=min) == expected
    assert all(component in nodes for component, nodes in members.items())


@pytest.mark.parametrize("steps", [3, 6])
def test_bipartite_page_rank(spark, dice, steps):
    edges = {
        (dice.choice([0, dice.randrange(12)]), dice.randrange(20)) for _ in range(40)
    }
    ranks_df = bipartite_page_rank(
        make_df(spark, "a int, b int", *edges), "a", "b", steps, 0.85
    )
    assert collect_by_key(ranks_df, "a", "rank") == pytest.approx(
        brute_force.page_rank(edges, steps)
    )


def assert_matches_are_exact(spark, items):
    def jaccard(left, right):
        return Fraction(len(set(left) & set(right)), len(set(left) | set(right)))

    similar_pairs = {
        (set_id, other_id): jaccard(tokens, other_tokens)
        for group, set_id, tokens in items
        for other_group, other_id, other_tokens in items
        if group == other_group
        and other_id < set_id
        and jaccard(tokens, other_tokens) >= Fraction(4, 5)
    }
    df = make_df(spark, "group int, id int, tokens array<string>", *items)
    matches = collect_by_key(match_earlier_sets(df), "id", "match_id", "similarity")
    assert set(matches) == {set_id for set_id, _ in similar_pairs}
    assert all(
        score == float(similar_pairs[set_id, match_id])
        for set_id, (match_id, score) in matches.items()
    )
    return matches


def test_set_matching_is_exact_across_set_sizes(spark, dice):
    vocabulary = [f"w{n}" for n in range(70)]
    sets = []
    for size in [*range(1, 22), 30, 45]:
        base_tokens = dice.sample(vocabulary, size)
        for _ in range(24):
            retained_tokens = dice.sample(
                base_tokens, size - dice.randint(0, size // 4)
            )
            token_pool = [*vocabulary, f"rare{len(sets)}"] * 2
            added_tokens = dice.sample(token_pool, dice.randint(0, 1 + size // 5))
            sets.append((dice.randrange(5), retained_tokens + added_tokens))
    dice.shuffle(sets)
    matches = assert_matches_are_exact(
        spark, [(g, n, tokens) for n, (g, tokens) in enumerate(sets)]
    )
    assert 50 < len(matches) < len(sets) - 50


def test_set_matching_searches_large_bucket_exhaustively(spark, dice):
    vocabulary = [f"w{n}" for n in range(26)]
    items = [(0, n, dice.sample(vocabulary, 17)) for n in range(500)]
    assert assert_matches_are_exact(spark, items)


def test_unmatched_large_sets_are_not_compared_pairwise(spark, dice, monkeypatch):
    def count_and_verify(pairs, sets):
        pair_counts.append(pairs.count())
        return original_verify(pairs, sets)

    pair_counts = []
    original_verify = similarity._verified
    monkeypatch.setattr(similarity, "_verified", count_and_verify)
    vocabulary = [f"w{n}" for n in range(200)]
    sets = [dice.sample(vocabulary, 20) for _ in range(2000)]
    sets += [
        [*vocabulary[:17], *(f"{prefix}{n}" for prefix in "abc")] for n in range(1000)
    ]
    sets_at_threshold = [tokens[:16] for tokens in sets[:300]]
    items = [(0, n, tokens) for n, tokens in enumerate(sets + sets_at_threshold)]
    matches_df = match_earlier_sets(
        make_df(spark, "group int, id int, tokens array<string>", *items)
    )
    matches = collect_by_key(matches_df, "id", "match_id", "similarity")
    assert len(matches) >= 297 and all(
        match == (n - 3000, 0.8) for n, match in matches.items()
    )
    assert sum(pair_counts) < 2 * len(items)
