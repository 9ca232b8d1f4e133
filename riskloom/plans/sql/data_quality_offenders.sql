-- The records that break each ownership and coverage rule.
SELECT * FROM (
    SELECT 'Risks missing owner', risk_id, 'High'
    FROM risks WHERE ifnull(risk_owner, '') SIMILAR TO ' *'
    UNION ALL
    SELECT 'Controls missing owner', control_id, 'High'
    FROM controls WHERE ifnull(control_owner, '') SIMILAR TO ' *'
    UNION ALL
    SELECT 'Critical applications missing technology owner', application_id, 'High'
    FROM applications
    WHERE ifnull(technology_owner, '') SIMILAR TO ' *' AND criticality = 'Critical'
    UNION ALL
    SELECT 'High residual risks without linked controls', risk_id, 'Critical'
    FROM risks ANTI JOIN controls USING (risk_id)
    WHERE risk_status != 'Closed' AND residual_score >= 15
    UNION ALL
    SELECT 'Overdue actions without owner', action_id, 'High'
    FROM issues_actions
    WHERE ifnull(action_owner, '') SIMILAR TO ' *'
        AND due_date < DATE '2026-06-01' AND status != 'Closed'
) AS offenders (issue_type, record_id, severity)
