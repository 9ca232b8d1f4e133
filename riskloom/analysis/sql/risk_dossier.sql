-- A nested record of controls and open actions for each open high risk.
-- uses: control_effectiveness
WITH links (source_type, linked_record_id, risk_id) AS (
    SELECT 'Risk', risk_id, risk_id FROM risks
    UNION
    SELECT 'Control Test', test_id, risk_id FROM control_tests JOIN controls USING (control_id)
),
guards AS (
    SELECT risk_id, list(
        {control_id: control_id, verdict: judged.control_effectiveness, failed_tests: failed_tests}
        ORDER BY control_id
    ) AS entries
    FROM control_effectiveness AS judged GROUP BY ALL
),
work AS (
    SELECT risk_id, list(
        {action_id: action_id, overdue: ifnull(due_date < DATE '2026-06-01', false)}
        ORDER BY action_id
    ) AS entries
    FROM issues_actions JOIN links USING (source_type, linked_record_id)
    WHERE status != 'Closed' GROUP BY ALL
)
SELECT
    risk_id, residual_score,
    ifnull(guards.entries, []) AS control_list, ifnull(work.entries, []) AS action_list
FROM risks LEFT JOIN guards USING (risk_id) LEFT JOIN work USING (risk_id)
WHERE risk_status != 'Closed' AND residual_score >= 15
