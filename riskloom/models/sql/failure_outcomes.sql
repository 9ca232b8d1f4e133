-- Whether each control really failed a test in the predicted quarter.
SELECT
    control_id,
    0 < count(*) FILTER (test_result = 'Fail' AND test_date BETWEEN '2026-03-01' AND '2026-05-31')
        AS failed_in_quarter
FROM controls LEFT JOIN control_tests USING (control_id)
GROUP BY ALL
