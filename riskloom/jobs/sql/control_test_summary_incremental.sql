-- Totals per control over the entry of each test that was recorded last.
WITH standing AS (
    FROM control_tests
    QUALIFY 1 = row_number() OVER (
        PARTITION BY test_id
        ORDER BY recorded_at DESC, control_id DESC NULLS LAST, test_result DESC NULLS LAST,
            failed_samples DESC NULLS LAST, test_date DESC NULLS LAST
    )
)
SELECT
    control_id,
    count(*) AS total_tests,
    count(*) FILTER (test_result = 'Pass') AS passed_tests,
    count(*) FILTER (test_result = 'Fail') AS failed_tests,
    count(*) FILTER (test_result = 'Partial') AS partial_tests,
    coalesce(sum(failed_samples), 0)::BIGINT AS failed_samples,
    max(test_date) AS latest_test_date
FROM standing
WHERE control_id IS NOT NULL
GROUP BY ALL
