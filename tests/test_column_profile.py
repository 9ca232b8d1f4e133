"""Test that column profiling stays exact, with bounded task memory, as cardinality grows."""

from riskloom.quality.queries import register_column_profile
from tests.support import logged_tasks, write_tables


def test_task_memory_stays_bounded_as_cardinality_grows(spark, tmp_path, small_slices):
    def measure_peak_memory(num_ids):
        variants = [f" t{n}" for n in range(100)]
        ids = [
            *(f"T{n}" for n in range(num_ids)),
            *variants,
            "T7",
            "T7",
            "T8",
            "T8",
            " ",
            None,
        ]
        tests = [
            {"test_id": test_id, "control_id": f"C{n % 5}"}
            for n, test_id in enumerate(ids)
        ]
        data_dir = write_tables(tmp_path / f"in{num_ids}", control_tests=tests)
        with logged_tasks(spark, tmp_path / f"events{num_ids}") as tasks:
            rows = register_column_profile(spark, data_dir).collect()
        profile = {row[:2]: row[2:] for row in rows}["control_tests", "test_id"]
        assert profile == (len(ids), 1, 1, num_ids + 101, num_ids + 1, 7, "T7", 3)
        return max(task["Peak Execution Memory"] for task in tasks)

    assert measure_peak_memory(440_000) < 1.5 * measure_peak_memory(110_000)
