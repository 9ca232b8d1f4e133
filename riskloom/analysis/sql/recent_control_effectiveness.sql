-- Each control's verdict on the past year, beside its lifetime verdict. 89.995% rounds to 90.
-- uses: control_effectiveness
WITH recent AS (FROM control_tests WHERE test_date BETWEEN '2025-06-01' AND '2026-05-31')
SELECT
    control_id,
    count(test_id) AS recent_tests,
    count(*) FILTER (test_result = 'Fail') AS recent_failed,
    count(*) FILTER (test_result = 'Partial') AS recent_partial,
    CASE
        WHEN recent_tests = 0 THEN 'Not Tested'
        WHEN recent_failed = 0 AND recent_partial <= 1
            AND count(*) FILTER (test_result = 'Pass') >= 0.89995 * recent_tests THEN 'Effective'
        WHEN recent_failed <= 1 THEN 'Needs Attention'
        ELSE 'Ineffective'
    END AS recent_verdict,
    any_value(judged.control_effectiveness) AS lifetime_verdict,
    recent_verdict = 'Effective' AND lifetime_verdict != 'Effective' AS recovered
FROM control_effectiveness AS judged LEFT JOIN recent USING (control_id)
GROUP BY control_id
