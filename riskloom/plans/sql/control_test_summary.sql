-- Test totals for every control id in the log.
SELECT
    control_id,
    count(*) AS total_tests,
    count(*) FILTER (test_result = 'Pass') AS passed_tests,
    count(*) FILTER (test_result = 'Fail') AS failed_tests,
    count(*) FILTER (test_result = 'Partial') AS partial_tests,
    coalesce(sum(failed_samples), 0)::BIGINT AS failed_samples,
    max(test_date) AS latest_test_date
FROM control_tests
GROUP BY ALL
