-- Open risks across business units and themes, with subtotals.
SELECT
    ['cell', 'unit', 'theme', 'all'][1 + grouping(business_unit, risk_category)] AS grain,
    business_unit, risk_category,
    count(*) AS open_risks,
    count(DISTINCT applications.application_id) AS applications_with_risks,
    count(*) FILTER (residual_score >= 15) AS high_residual_risks,
    count(*) FILTER (target_treatment_date < DATE '2026-06-01') AS treatment_overdue,
    avg(inherent_score::BIGINT - residual_score) AS avg_reduction
FROM risks LEFT JOIN applications USING (application_id)
WHERE risk_status != 'Closed'
GROUP BY CUBE (business_unit, risk_category)
HAVING count(*) > 0
