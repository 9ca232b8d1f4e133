-- The faults of each risk.
WITH checked AS (
    SELECT risk_id, [
        if(applications.application_id IS NOT NULL, NULL, 'unknown_application'),
        if(inherent_likelihood BETWEEN 1 AND 5 AND inherent_impact BETWEEN 1 AND 5,
           NULL, 'bad_scale'),
        if(inherent_score BETWEEN 1 AND 25 AND residual_score BETWEEN 1 AND 25, NULL, 'bad_score'),
        if(residual_score > inherent_score, 'residual_above_inherent', NULL),
        if(risk_status IN ('Open', 'Treatment in progress', 'Closed'), NULL, 'bad_status'),
        if(identified_date <= DATE '2026-06-01', NULL, 'bad_identified_date'),
        if(target_treatment_date < identified_date, 'target_before_identified', NULL)
    ] AS findings
    FROM risks LEFT JOIN applications USING (application_id)
)
SELECT
    risk_id, list_count(findings) = 0 AS is_valid,
    [fault FOR fault IN findings IF fault IS NOT NULL] AS faults
FROM checked
