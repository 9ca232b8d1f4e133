-- Each unit's data quality checks, and whether they let its scorecard be released.
-- uses: executive_summary_ranked, data_quality_offenders, control_effectiveness, high_residual_risks
WITH checks (issue_type, record_id, unit) AS (
    SELECT 'Risks missing owner', risk_id, business_unit FROM risk_base
    UNION ALL
    SELECT 'Controls missing owner', control_id, business_unit FROM control_effectiveness
    UNION ALL
    SELECT 'Critical applications missing technology owner', application_id, business_unit
    FROM applications WHERE criticality = 'Critical'
    UNION ALL
    SELECT 'High residual risks without linked controls', risk_id, business_unit
    FROM high_residual_risks
    UNION ALL
    SELECT DISTINCT 'Overdue actions without owner', action_id, business_unit
    FROM action_attribution WHERE status != 'Closed' AND due_date < DATE '2026-06-01'
)
SELECT
    business_unit,
    count(record_id) AS total_checks,
    count(severity) AS failed_checks,
    20 * failed_checks <= total_checks AS released,
    risk_exposure_score,
    executive_rag
FROM executive_summary_ranked
LEFT JOIN checks ON business_unit = ifnull(unit, 'Enterprise / Audit')
LEFT JOIN data_quality_offenders USING (issue_type, record_id)
GROUP BY business_unit, risk_exposure_score, executive_rag
