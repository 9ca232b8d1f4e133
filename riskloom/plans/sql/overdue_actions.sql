-- Late open actions with their ageing band and priority.
SELECT
    * EXCLUDE (first_day, last_day),
    CASE
        WHEN days_overdue < 30 THEN 'Monitor'
        WHEN days_overdue >= 60 AND severity IN ('High', 'Critical') THEN 'Escalate'
        ELSE 'Management attention'
    END AS action_priority
FROM (SELECT *, (DATE '2026-06-01' - due_date)::INT AS days_overdue FROM issues_actions)
-- The days overdue that each ageing band covers, its name and its place in the order.
JOIN (VALUES
    (1, 29, '1-29 days', 4),
    (30, 59, '30-59 days', 3),
    (60, 89, '60-89 days', 2),
    (90, NULL, '90+ days', 1)
) AS bands (first_day, last_day, ageing_band, ageing_band_sort)
    ON days_overdue BETWEEN first_day AND ifnull(last_day, days_overdue)
WHERE status != 'Closed'
