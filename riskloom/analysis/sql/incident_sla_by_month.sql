-- Incident counts, breach rate and median resolution time per unit and month.
-- uses: current_incidents
SELECT
    business_unit, date_trunc('month', timezone('UTC', opened_at))::DATE AS month_start,
    count(*) AS total_incidents,
    count(*) FILTER (severity IN ('High', 'Major', 'Critical')) AS high_severity_incidents,
    count(*) FILTER (sla_breached) AS sla_breached_incidents,
    avg(sla_breached::INT) AS breach_rate,
    median((epoch_us(resolved_at) - epoch_us(opened_at)) / 1e6) FILTER (resolved_at >= opened_at)
        AS median_seconds
FROM current_incidents LEFT JOIN applications USING (application_id)
WHERE opened_at IS NOT NULL
GROUP BY ALL
