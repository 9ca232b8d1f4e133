-- Failed tests and severe incidents that nobody has raised an action for.
WITH findings (finding_type, source_type, linked_record_id, day) AS (
    SELECT 'Failed test', 'Control Test', test_id, test_date
    FROM control_tests WHERE test_result = 'Fail'
    UNION ALL
    SELECT 'Severe incident', 'Incident PIR', incident_id, timezone('UTC', opened_at)::DATE
    FROM incidents WHERE severity IN ('High', 'Major', 'Critical')
)
SELECT
    finding_type, linked_record_id AS record_id, min(day) AS found_date,
    (DATE '2026-06-01' - min(day))::INT AS age_days
FROM findings ANTI JOIN issues_actions USING (source_type, linked_record_id)
GROUP BY finding_type, linked_record_id
