-- Every action, once per record row that it matches, with the application that row leads to.
WITH records (source_type, linked_record_id, application_id) AS (
    SELECT 'Risk', risk_id, application_id FROM risks
    UNION ALL
    SELECT 'Control Test', test_id, application_id
    FROM control_tests LEFT JOIN controls USING (control_id) LEFT JOIN risks USING (risk_id)
    UNION ALL
    SELECT 'Incident PIR', incident_id, application_id FROM incidents
)
SELECT * FROM issues_actions LEFT JOIN records USING (source_type, linked_record_id)
