-- The age of every open action.
-- uses: overdue_actions
SELECT
    action_id, pending.status, pending.severity, pending.due_date,
    (DATE '2026-06-01' - pending.due_date)::INT AS days_overdue,
    ifnull(late.ageing_band, 'Not overdue') AS ageing_band,
    ifnull(late.ageing_band_sort, 5) AS ageing_band_sort,
    ifnull(late.action_priority, 'Monitor') AS action_priority,
    pending.status = 'Overdue' AND late.action_id IS NULL AS status_conflict
FROM issues_actions AS pending LEFT JOIN overdue_actions AS late USING (action_id)
WHERE pending.status != 'Closed'
