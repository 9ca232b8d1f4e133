-- Every risk with its application, ratings, age and treatment status.
-- The numbers are the lowest score of each rating.
SELECT
    risk_id, application_id, application_name, business_unit, criticality, business_owner,
    technology_owner, data_sensitivity,
    risks.* EXCLUDE (risk_id, application_id, inherent_likelihood, inherent_impact),
    CASE
        WHEN residual_score >= 20 THEN 'Critical'
        WHEN residual_score >= 15 THEN 'High'
        WHEN residual_score >= 8 THEN 'Medium'
        ELSE 'Low'
    END AS residual_rating,
    CASE
        WHEN inherent_score >= 20 THEN 'Critical'
        WHEN inherent_score >= 15 THEN 'High'
        WHEN inherent_score >= 8 THEN 'Medium'
        ELSE 'Low'
    END AS inherent_rating,
    (DATE '2026-06-01' - identified_date)::INT AS risk_age_days,
    if(risk_status != 'Closed' AND target_treatment_date < DATE '2026-06-01',
       'Treatment Overdue', 'On Track / Closed') AS treatment_status
FROM risks LEFT JOIN applications USING (application_id)
