-- The records behind each unit's exposure score, with their points.
-- uses: high_residual_risks, action_attribution
SELECT business_unit, measure, record_id, count(*) AS times_counted, sum(weight)::BIGINT AS points
FROM (
    SELECT business_unit, 'high_residual_risks', risk_id, 5 FROM high_residual_risks
    UNION ALL
    SELECT business_unit, 'failed_control_tests', test_id, 1
    FROM control_tests
    JOIN controls USING (control_id) JOIN risks USING (risk_id) JOIN applications USING (application_id)
    WHERE test_result = 'Fail'
    UNION ALL
    SELECT business_unit, 'high_severity_incidents', incident_id, 3
    FROM incidents JOIN applications USING (application_id)
    WHERE severity IN ('High', 'Major', 'Critical')
    UNION ALL
    SELECT business_unit, 'overdue_actions', action_id, 4
    FROM action_attribution WHERE status != 'Closed' AND due_date < DATE '2026-06-01'
) AS scored (business_unit, measure, record_id, weight)
WHERE business_unit IS NOT NULL
GROUP BY ALL
