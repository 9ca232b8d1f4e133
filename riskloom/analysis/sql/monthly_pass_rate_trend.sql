-- Monthly, rolling and previous pass rates for each theme.
WITH months AS (
    SELECT
        risk_category, date_trunc('month', test_date)::DATE AS month_start,
        count(*) AS total_tests,
        count(*) FILTER (test_result = 'Pass') AS passed_tests,
        count(*) FILTER (test_result = 'Fail') AS failed_tests,
        passed_tests / total_tests AS pass_rate
    FROM control_tests LEFT JOIN controls USING (control_id) LEFT JOIN risks USING (risk_id)
    WHERE test_date IS NOT NULL
    GROUP BY risk_category, month_start
)
SELECT
    now.*,
    sum(past.passed_tests) / sum(past.total_tests) AS rolling_pass_rate,
    max(past.pass_rate) FILTER (date_diff('month', past.month_start, now.month_start) = 1)
        AS previous_pass_rate
FROM months AS now JOIN months AS past ON past.risk_category IS NOT DISTINCT FROM now.risk_category
WHERE date_diff('month', past.month_start, now.month_start) BETWEEN 0 AND 2
GROUP BY ALL
