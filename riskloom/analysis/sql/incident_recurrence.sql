-- How many incidents preceded each one on its application within 30 days.
SELECT
    *,
    count(*) OVER (history RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING) AS prior_30_days,
    max(opened_at) OVER (history RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS previous_opened_at,
    prior_30_days >= 3 AS recurring
FROM (
    SELECT application_id, incident_id, min(opened_at) AS opened_at
    FROM incidents WHERE application_id IS NOT NULL AND opened_at IS NOT NULL GROUP BY ALL
)
WINDOW history AS (PARTITION BY application_id ORDER BY epoch_us(opened_at))
