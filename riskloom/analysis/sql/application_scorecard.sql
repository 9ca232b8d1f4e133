-- The exposure score and colour of each application.
-- uses: action_applications
WITH points (application_id, kind, weight) AS (
    SELECT application_id, 'risk', 5
    FROM risks WHERE risk_status != 'Closed' AND residual_score >= 15
    UNION ALL
    SELECT application_id, 'test', 1
    FROM control_tests JOIN controls USING (control_id) JOIN risks USING (risk_id)
    WHERE test_result = 'Fail'
    UNION ALL
    SELECT application_id, 'action', 4
    FROM action_applications WHERE status != 'Closed' AND due_date < DATE '2026-06-01'
    UNION ALL
    SELECT application_id, 'incident', 3
    FROM incidents WHERE severity IN ('High', 'Major', 'Critical')
)
SELECT
    application_id, business_unit, criticality,
    count(*) FILTER (kind = 'risk') AS high_residual_risks,
    count(*) FILTER (kind = 'test') AS failed_control_tests,
    count(*) FILTER (kind = 'action') AS overdue_actions,
    count(*) FILTER (kind = 'incident') AS high_severity_incidents,
    ifnull(sum(weight), 0)::BIGINT AS risk_exposure_score,
    if(risk_exposure_score < 35, 'Green', if(risk_exposure_score < 55, 'Amber', 'Red'))
        AS executive_rag
FROM applications LEFT JOIN points USING (application_id)
GROUP BY application_id, business_unit, criticality
