-- The risks, controls and actions on each owner's desk.
-- uses: control_effectiveness
SELECT
    nullif(lower(trim(name, ' ')), '') AS owner,
    count(*) FILTER (risk_status != 'Closed') AS open_risks,
    count(*) FILTER (risk_status != 'Closed' AND residual_score >= 15) AS high_risks,
    count(verdict) AS total_controls,
    count(*) FILTER (verdict != 'Effective') AS weak_controls,
    count(*) FILTER (status != 'Closed') AS open_actions,
    count(*) FILTER (status != 'Closed' AND days > 0) AS overdue_actions,
    max(days) FILTER (status != 'Closed' AND days > 0) AS oldest_overdue_days
FROM (
    SELECT risk_owner AS name, risk_status, residual_score FROM risks
    UNION ALL BY NAME
    SELECT control_owner AS name, judged.control_effectiveness AS verdict
    FROM control_effectiveness AS judged
    UNION ALL BY NAME
    SELECT action_owner AS name, status, (DATE '2026-06-01' - due_date)::INT AS days
    FROM issues_actions
)
GROUP BY ALL
