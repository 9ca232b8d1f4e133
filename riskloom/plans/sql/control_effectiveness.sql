-- Every control with its test record and verdict. The rate is rounded in whole hundredths.
WITH counted AS (
    SELECT
        controls.*,
        count(test_id) AS total_tests,
        count(*) FILTER (test_result = 'Pass') AS passed_tests,
        count(*) FILTER (test_result = 'Fail') AS failed_tests,
        count(*) FILTER (test_result = 'Partial') AS partial_tests,
        coalesce(sum(failed_samples), 0)::BIGINT AS failed_samples,
        max(test_date) AS latest_test_date
    FROM controls LEFT JOIN control_tests USING (control_id)
    GROUP BY ALL
)
SELECT
    control_id, risk_id, risk_title, risk_category, application_name, business_unit, criticality,
    counted.* EXCLUDE (control_id, risk_id),
    (((20000 * passed_tests + total_tests) // nullif(2 * total_tests, 0)) * 0.01)::DECIMAL(5, 2)
        AS pass_rate_pct,
    CASE
        WHEN pass_rate_pct IS NULL THEN 'Not Tested'
        WHEN failed_tests = 0 AND partial_tests <= 1 AND pass_rate_pct >= 90 THEN 'Effective'
        WHEN failed_tests <= 1 THEN 'Needs Attention'
        ELSE 'Ineffective'
    END AS control_effectiveness
FROM counted LEFT JOIN risks USING (risk_id) LEFT JOIN applications USING (application_id)
