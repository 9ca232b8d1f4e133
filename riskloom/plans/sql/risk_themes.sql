-- A score and a priority for each category that has an open risk.
WITH guards AS (SELECT risk_category, control_id FROM controls JOIN risks USING (risk_id)),
tests AS (SELECT risk_category, test_result FROM control_tests JOIN guards USING (control_id)),
work AS (
    SELECT risk_category, due_date
    FROM issues_actions JOIN risks ON linked_record_id = risk_id
    WHERE source_type = 'Risk' AND status != 'Closed'
),
themes AS (
    SELECT
        risk_category AS theme,
        count(*) AS total_risks,
        count(*) FILTER (residual_score >= 15) AS high_residual_risks,
        sum(residual_score)::BIGINT AS points,
        nullif(count(residual_score), 0) AS scored
    FROM risks WHERE risk_status != 'Closed' GROUP BY ALL
),
measured AS (
    SELECT
        theme AS risk_category, total_risks, high_residual_risks,
        try_cast(sign(points) * ((200 * abs(points) + scored) // (2 * scored)) * 0.01
                 AS DECIMAL(5, 2)) AS avg_residual_score,
        (SELECT count(*) FROM guards WHERE guards.risk_category = theme) AS total_controls,
        (SELECT count(*) FROM tests WHERE tests.risk_category = theme AND test_result = 'Fail')
            AS failed_control_tests,
        (SELECT count(*) FROM tests WHERE tests.risk_category = theme AND test_result = 'Partial')
            AS partial_control_tests,
        (SELECT count(*) FROM work WHERE work.risk_category = theme) AS open_actions,
        (SELECT count(*) FROM work WHERE work.risk_category = theme AND due_date < '2026-06-01')
            AS overdue_actions
    FROM themes
)
SELECT
    *,
    5 * high_residual_risks + failed_control_tests + 4 * overdue_actions AS theme_risk_score,
    ['Priority 1', 'Priority 2', 'Monitor'][
        ntile(3) OVER (ORDER BY theme_risk_score DESC, risk_category NULLS LAST)
    ] AS theme_priority
FROM measured
