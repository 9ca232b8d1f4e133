-- Runs of openings at most 30 minutes apart that hold three or more incidents.
WITH gaps AS (
    SELECT *, epoch_us(opened_at) - lag(epoch_us(opened_at)) OVER history AS micros
    FROM incidents
    WHERE application_id IS NOT NULL AND opened_at IS NOT NULL
    WINDOW history AS (PARTITION BY application_id ORDER BY opened_at)
),
bursts AS (
    SELECT *, count(*) FILTER (micros > 1800000000) OVER history AS burst
    FROM gaps
    WINDOW history AS (PARTITION BY application_id ORDER BY opened_at)
)
SELECT
    application_id, min(opened_at) AS first_opened_at, max(opened_at) AS last_opened_at,
    count(DISTINCT incident_id) AS incident_count,
    count(DISTINCT incident_id) FILTER (severity IN ('High', 'Major', 'Critical'))
        AS severe_incidents
FROM bursts
GROUP BY application_id, burst
HAVING incident_count >= 3
