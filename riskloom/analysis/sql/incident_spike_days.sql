-- Days on which an application had unusually many incidents.
WITH days AS (
    SELECT
        application_id, timezone('UTC', opened_at)::DATE AS day,
        count(DISTINCT incident_id) AS incident_count
    FROM incidents WHERE application_id IS NOT NULL AND opened_at IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT
        now.*,
        ifnull(sum(past.incident_count), 0) AS total,
        ifnull(sum(past.incident_count * past.incident_count), 0) AS squares
    FROM days AS now LEFT JOIN days AS past
        ON past.application_id = now.application_id AND now.day - past.day BETWEEN 1 AND 28
    WHERE now.incident_count >= 5
    GROUP BY ALL
)
SELECT
    application_id, day, incident_count,
    total / 28 AS baseline_mean, sqrt(28 * squares - total * total) / 28 AS baseline_stddev
FROM compared
WHERE (28 * incident_count - total) * abs(28 * incident_count - total)
    > 9 * (28 * squares - total * total)
