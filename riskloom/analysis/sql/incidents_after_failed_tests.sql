-- The failed control tests that came shortly before each severe incident.
WITH severe AS (
    SELECT application_id, incident_id, timezone('UTC', min(opened_at))::DATE AS opened_date
    FROM incidents
    WHERE severity IN ('High', 'Major', 'Critical')
        AND application_id IS NOT NULL AND opened_at IS NOT NULL
    GROUP BY application_id, incident_id
),
failures AS (
    SELECT application_id, control_id, test_date
    FROM control_tests JOIN controls USING (control_id) JOIN risks USING (risk_id)
    WHERE test_result = 'Fail'
)
SELECT
    severe.*,
    count(control_id) AS failed_tests,
    count(DISTINCT control_id) AS failed_controls,
    max(test_date) AS last_failed_date
FROM severe LEFT JOIN failures
    ON failures.application_id = severe.application_id AND opened_date - test_date BETWEEN 1 AND 30
GROUP BY ALL
