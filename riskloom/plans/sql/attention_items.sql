-- High risks, weak controls and overdue actions as a single worklist.
-- uses: high_residual_risks, control_effectiveness, overdue_actions, action_attribution
WITH advice (verdict, recommendation) AS (VALUES
    ('Ineffective', 'Escalate control remediation and retesting'),
    ('Needs Attention', 'Review control design and recent test failures'),
    ('Not Tested', 'Confirm testing schedule and control ownership')
)
SELECT * FROM (
    SELECT 'High Residual Risk', risk_id, risk_title, business_unit, application_name, risk_owner,
        residual_score, residual_rating, recommended_management_action
    FROM high_residual_risks
    UNION ALL
    SELECT 'Weak / Ineffective Control', control_id, control_name, business_unit, application_name,
        control_owner, failed_tests + partial_tests, verdict, recommendation
    FROM control_effectiveness AS judged JOIN advice ON verdict = judged.control_effectiveness
    UNION ALL
    SELECT 'Overdue Remediation', action_id, action_title, business_unit, application_name,
        action_owner, days_overdue, severity, action_priority
    FROM overdue_actions JOIN action_attribution USING (action_id)
) AS items (item_type, item_id, item_title, business_unit, application_name, owner,
            priority_score, severity, recommended_action)
