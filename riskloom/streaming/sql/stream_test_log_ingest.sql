-- Each distinct entry of the test log with its outcome.
SELECT DISTINCT
    control_tests.*,
    CASE
        WHEN controls.control_id IS NULL THEN 'unknown_control'
        WHEN ifnull(test_result, '') NOT IN ('Pass', 'Fail', 'Partial') THEN 'bad_result'
        WHEN test_date <= timezone('UTC', recorded_at)::DATE THEN 'accepted'
        ELSE 'bad_date'
    END AS outcome,
    (timezone('UTC', recorded_at)::DATE - test_date)::INT AS days_late
FROM control_tests LEFT JOIN controls USING (control_id)
