"""Tests for sketch error bounds and for unbiased, deterministic audit sampling."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from riskloom.cross_checks import build_cross_check_sql
from riskloom.estimates import queries, sketches
from riskloom.sources.stored import SnapshotTable
from tests.support import (
    assert_same_rows,
    collect_by_key,
    logged_tasks,
    read_table,
    rows_of,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """One business unit with enough controls and incidents to force sketches to approximate."""
    rng = random.Random(3)
    start = datetime(2026, 1, 1, tzinfo=UTC)
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        applications=[{"application_id": "A1", "business_unit": "North"}],
        risks=[{"risk_id": "R", "application_id": "A1"}],
        controls=[{"control_id": f"C{n}", "risk_id": "R"} for n in range(30_000)],
        control_tests=[
            {
                "test_id": f"T{n:05d}",
                "control_id": f"C{rng.randrange(30_000)}",
                "test_result": rng.choice(["Pass", "Fail", "Partial"]),
                "test_date": start.date() + timedelta(rng.randrange(170)),
            }
            for n in range(60_000)
        ],
        incidents=[
            {
                "incident_id": f"I{n}",
                "application_id": f"A{int(rng.paretovariate(0.25))}",
                "opened_at": start,
                "resolved_at": start + timedelta(seconds=rng.lognormvariate(10, 1)),
            }
            for n in range(60_000)
        ],
    )


@pytest.fixture(params=["messy_dir", "sample_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_grouped_sql(name, data_dir):
    """Run the named cross-check query and return its third column keyed by the first two."""
    rows = (
        tuple(row.values())
        for row in run_sql(build_cross_check_sql(name), data_dir).to_pylist()
    )
    return {row[:2]: row[2] for row in rows}


def test_estimates_controls_tested_from_stored_sketches(spark, tmp_path, data_dir):
    tested_controls = run_grouped_sql("tested_controls", data_dir)
    rows = rows_of(queries.approx_controls_tested(spark, data_dir, str(tmp_path)))
    assert len(rows) == len(tested_controls)
    for row in rows:
        controls = tested_controls[row["business_unit"], row["period"]]
        assert row["test_rows"] == len(controls)
        assert row["controls_tested"] == pytest.approx(len(set(controls)), rel=0.03)
    sketches_df = SnapshotTable(spark, str(tmp_path)).read()
    assert_same_rows(rows_of(sketches.controls_tested(sketches_df)), rows)


def test_percentiles_are_observed_durations_within_rank_error(spark, data_dir):
    durations = run_grouped_sql("resolution_seconds", data_dir)
    rows = rows_of(queries.approx_resolution_percentiles(spark, data_dir))
    assert len(rows) == len(durations)
    for row in rows:
        seconds = durations[row["business_unit"], row["severity"]]
        assert row["resolved_rows"] == len(seconds)
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}_seconds"]
            tolerance = 0.005 * len(seconds) + 1
            min_rank = bisect_left(seconds, value) + 1
            max_rank = bisect_right(seconds, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(seconds)
                <= max_rank + tolerance
            )


def test_noisy_applications_match_exact_heavy_hitters(spark, data_dir):
    counts = Counter(row["application_id"] for row in read_table(data_dir, "incidents"))
    del counts[None]
    report = queries.approx_noisy_applications(spark, data_dir)
    assert collect_by_key(report, *report.columns) == {
        application_id: (row_count, counts.total())
        for application_id, row_count in counts.most_common(200)
        if row_count * 200 >= counts.total()
    }


def test_sample_sizes_and_weights(spark, data_dir):
    strata = run_grouped_sql("audit_strata", data_dir)
    sampled = defaultdict(list)
    for row in rows_of(queries.audit_test_sample(spark, data_dir)):
        stratum = row["business_unit"], row["test_result"]
        population = len(strata[stratum])
        assert (row["population"], row["weight"]) == (
            population,
            population / min(population, 25),
        )
        sampled[stratum].append(row["test_id"])
    for stratum, tests in strata.items():
        assert (
            len(sampled[stratum])
            == len(set(sampled[stratum]) & set(tests))
            == min(len(tests), 25)
        )


def test_sample_ignores_row_order_and_duplicates(spark, tmp_path, messy, messy_dir):
    tests = messy["control_tests"][::-1] + messy["control_tests"][:100]
    reordered_dir = write_tables(tmp_path, **{**messy, "control_tests": tests})
    samples = [
        queries.audit_test_sample(spark, path) for path in (messy_dir, reordered_dir)
    ]
    assert_same_rows(*map(rows_of, samples))


def test_sample_is_uniform_across_id_range(spark, crowded_dir):
    samples = [
        queries.audit_test_sample(spark, crowded_dir, seed).collect()
        for seed in range(4)
    ]
    bucket_counts = Counter(
        int(row.test_id[1:]) // 20_000 for rows in samples for row in rows
    )
    assert len({row.test_id for rows in samples for row in rows}) > 290
    assert all(75 <= bucket_counts[bucket] <= 125 for bucket in range(3))


def test_peak_task_memory_is_bounded_as_input_grows(
    spark, tmp_path, cluster_plans, small_slices
):
    def measure_peak_memory(size):
        test_defaults = {"control_id": "C", "test_result": "Pass"}
        data_dir = write_tables(
            tmp_path / f"in{size}",
            applications=[{"application_id": "A", "business_unit": "North"}],
            risks=[{"risk_id": "R", "application_id": "A"}],
            controls=[{"control_id": "C", "risk_id": "R"}],
            control_tests=[{"test_id": f"T{n}", **test_defaults} for n in range(size)],
        )
        with logged_tasks(spark, tmp_path / f"events{size}") as tasks:
            sample = queries.audit_test_sample(spark, data_dir).collect()
        assert [row.population for row in sample] == [size] * 25
        return max(task["Peak Execution Memory"] for task in tasks)

    assert measure_peak_memory(600_000) < 1.5 * measure_peak_memory(150_000)
