-- The four counts by which applications are segmented.
SELECT
    id AS application_id,
    (SELECT count(*) FROM risks WHERE application_id = id AND risk_status != 'Closed')
        AS open_risks,
    (
        SELECT count(*) FROM risks
        WHERE application_id = id AND risk_status != 'Closed' AND residual_score >= 15
    ) AS high_risks,
    (
        SELECT count(*)
        FROM control_tests JOIN controls USING (control_id) JOIN risks USING (risk_id)
        WHERE application_id = id AND test_result = 'Fail'
    ) AS failed_tests,
    (SELECT count(DISTINCT incident_id) FROM incidents WHERE application_id = id) AS incident_count
FROM (SELECT application_id AS id FROM applications)
