-- The spells in which a control kept failing: failing days that share their next passing day.
WITH failing AS (
    SELECT DISTINCT control_id, test_date FROM control_tests
    WHERE test_result = 'Fail' AND control_id IS NOT NULL AND test_date IS NOT NULL
),
passing AS (
    SELECT control_id, test_date FROM control_tests WHERE test_result = 'Pass' EXCEPT FROM failing
)
SELECT
    control_id, min(test_date) AS first_fail_date, max(test_date) AS last_fail_date,
    count(*) AS failing_days, recovered_date,
    (recovered_date - min(test_date))::INT AS days_to_recover
FROM (
    SELECT *, (
        SELECT min(passing.test_date) FROM passing
        WHERE passing.control_id = failing.control_id AND passing.test_date > failing.test_date
    ) AS recovered_date
    FROM failing
)
GROUP BY control_id, recovered_date
