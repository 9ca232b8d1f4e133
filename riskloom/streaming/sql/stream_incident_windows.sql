-- Distinct incident entries per unit in 24-hour periods that start every 6 hours.
WITH placed AS (
    SELECT
        *,
        time_bucket(INTERVAL 6 HOURS, timezone('UTC', opened_at)) - to_hours(unnest([0, 6, 12, 18]))
            AS period
    FROM (SELECT DISTINCT * FROM incidents WHERE opened_at IS NOT NULL)
    LEFT JOIN applications USING (application_id)
)
SELECT
    business_unit,
    timezone('UTC', period) AS window_start,
    timezone('UTC', period + INTERVAL 24 HOURS) AS window_end,
    count(*) AS entries,
    count(*) FILTER (severity IN ('High', 'Major', 'Critical')) AS high_severity,
    count(*) FILTER (sla_breached) AS sla_breaches
FROM placed
GROUP BY ALL
