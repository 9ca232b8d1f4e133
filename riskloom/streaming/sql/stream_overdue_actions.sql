-- The overdue list on the next reporting date, once every change has arrived.
-- uses: action_register_upsert
SELECT
    * EXCLUDE (last_update_id),
    ['1-29 days', '30-59 days', '60-89 days', '90+ days'][1 + least(days_overdue // 30, 3)]
        AS ageing_band,
    (4 - least(days_overdue // 30, 3))::INT AS ageing_band_sort,
    CASE
        WHEN days_overdue < 30 THEN 'Monitor'
        WHEN days_overdue >= 60 AND severity IN ('High', 'Critical') THEN 'Escalate'
        ELSE 'Management attention'
    END AS action_priority
FROM (SELECT *, (DATE '2026-09-01' - due_date)::INT AS days_overdue FROM action_register_upsert)
WHERE days_overdue > 0 AND status != 'Closed'
