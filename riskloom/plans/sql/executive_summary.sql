-- The scorecard of each business unit, coloured by fixed thresholds.
-- uses: action_attribution
WITH placed AS (SELECT * FROM risks JOIN applications USING (application_id)),
guards AS (SELECT business_unit, control_id FROM controls JOIN placed USING (risk_id)),
facts AS (
    SELECT business_unit, application_id, risk_id, residual_score
    FROM placed WHERE risk_status != 'Closed'
    UNION ALL BY NAME
    SELECT * FROM guards
    UNION ALL BY NAME
    SELECT business_unit, test_result FROM control_tests JOIN guards USING (control_id)
    UNION ALL BY NAME
    SELECT business_unit, incident_id, severity, sla_breached
    FROM incidents JOIN applications USING (application_id)
    UNION ALL BY NAME
    SELECT business_unit, action_id, due_date FROM action_attribution WHERE status != 'Closed'
),
measured AS (
    SELECT
        business_unit,
        count(DISTINCT application_id) AS applications_with_risks,
        count(risk_id) AS total_risks,
        count(*) FILTER (residual_score >= 15) AS high_residual_risks,
        try_cast(ifnull(
            sign(sum(residual_score)) * (
                (200 * abs(sum(residual_score)) + count(residual_score))
                // nullif(2 * count(residual_score), 0)
            ), 0)::BIGINT * 0.01 AS DECIMAL(5, 2)) AS avg_residual_score,
        count(control_id) AS total_controls,
        count(*) FILTER (test_result = 'Fail') AS failed_control_tests,
        count(*) FILTER (test_result = 'Partial') AS partial_control_tests,
        count(DISTINCT incident_id) AS total_incidents,
        count(*) FILTER (severity IN ('High', 'Major', 'Critical')) AS high_severity_incidents,
        count(*) FILTER (sla_breached) AS sla_breached_incidents,
        count(DISTINCT action_id) AS open_actions,
        count(*) FILTER (due_date < DATE '2026-06-01') AS overdue_actions
    FROM (SELECT business_unit FROM applications UNION VALUES ('Enterprise / Audit'))
    LEFT JOIN facts USING (business_unit)
    GROUP BY business_unit
)
SELECT
    *,
    5 * high_residual_risks + failed_control_tests + 4 * overdue_actions
        + 3 * high_severity_incidents AS risk_exposure_score,
    if(risk_exposure_score < 35, 'Green', if(risk_exposure_score < 55, 'Amber', 'Red'))
        AS executive_rag
FROM measured
