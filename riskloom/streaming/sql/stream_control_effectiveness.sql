-- The verdicts once every test has arrived.
-- uses: control_effectiveness
SELECT
    control_id, total_tests, passed_tests, failed_tests, partial_tests, pass_rate_pct,
    judged.control_effectiveness
FROM control_effectiveness AS judged
