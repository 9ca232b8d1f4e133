-- Each unit's open risks on the grid of likelihood and impact.
WITH grid AS (
    SELECT
        business_unit,
        (1 + cell // 5)::INT AS inherent_likelihood, (1 + cell % 5)::INT AS inherent_impact
    FROM (SELECT DISTINCT business_unit, unnest(range(25)) AS cell FROM applications)
    WHERE business_unit IS NOT NULL
),
placed AS (FROM risks JOIN applications USING (application_id) WHERE risk_status != 'Closed')
SELECT
    grid.*,
    count(risk_id) AS open_risks,
    count(*) FILTER (residual_score >= 15) AS high_residual_risks,
    avg(residual_score) AS avg_residual_score
FROM grid LEFT JOIN placed USING (business_unit, inherent_likelihood, inherent_impact)
GROUP BY ALL
