-- The worklist items that are new, gone or changed between two reports.
-- uses: updated_risks, overdue_actions, stream_overdue_actions
WITH items (side, item_type, item_id, owner, severity, advice) AS (
    SELECT
        side, 'High Residual Risk', risk_id, risk_owner,
        if(residual_score < 20, 'High', 'Critical'),
        if(residual_score < 20, 'Prioritise remediation', 'Immediate executive attention')
    FROM (
        SELECT 'old' AS side, * FROM risks UNION BY NAME SELECT 'new' AS side, * FROM updated_risks
    )
    WHERE risk_status != 'Closed' AND residual_score >= 15
    UNION ALL
    SELECT side, 'Overdue Remediation', action_id, action_owner, severity, action_priority
    FROM (
        SELECT 'old' AS side, * FROM overdue_actions
        UNION ALL SELECT 'new', * FROM stream_overdue_actions
    )
)
SELECT
    item_type, item_id,
    if(was.side IS NULL, 'added', if(now.side IS NULL, 'removed', 'changed')) AS change_type,
    was.owner AS old_owner, now.owner AS new_owner,
    was.severity AS old_severity, now.severity AS new_severity,
    was.advice AS old_recommended_action, now.advice AS new_recommended_action
FROM (FROM items WHERE side = 'old') AS was
FULL JOIN (FROM items WHERE side = 'new') AS now USING (item_type, item_id)
WHERE was.owner IS DISTINCT FROM now.owner
    OR was.severity IS DISTINCT FROM now.severity
    OR was.advice IS DISTINCT FROM now.advice
