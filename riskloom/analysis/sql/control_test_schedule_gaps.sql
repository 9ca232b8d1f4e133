-- How each live control's testing keeps up with its stated frequency.
WITH schedule (frequency, allowed_days) AS (
    VALUES ('Daily', 1), ('Weekly', 7), ('Monthly', 31), ('Quarterly', 92), ('Annually', 366)
),
days AS (
    SELECT *, test_date - lag(test_date) OVER (PARTITION BY control_id ORDER BY test_date) AS gap
    FROM (SELECT DISTINCT control_id, test_date FROM control_tests WHERE test_date <= '2026-06-01')
)
SELECT
    control_id, allowed_days,
    count(test_date) AS test_days,
    max(gap)::INT AS longest_gap_days,
    count(*) FILTER (gap > allowed_days) AS late_gaps,
    (DATE '2026-06-01' - max(test_date))::INT AS days_since_test,
    ifnull(days_since_test > allowed_days, true) AS test_overdue
FROM controls JOIN schedule USING (frequency) LEFT JOIN days USING (control_id)
WHERE control_status IS DISTINCT FROM 'Retired'
GROUP BY control_id, allowed_days
