-- Each unit's score and colour on every day, from a full copy of the records for each day.
WITH days AS (
    SELECT unnest(generate_series(DATE '2026-06-01', DATE '2026-09-01', INTERVAL 1 DAY))::DATE AS day
),
day_risks AS (
    SELECT day, risk_id, business_unit, risk_status, residual_score
    FROM days
    JOIN (SELECT *, false AS is_delete FROM risks UNION BY NAME FROM risk_updates)
        ON changed_at IS NULL OR changed_at < day
    LEFT JOIN applications USING (application_id)
    QUALIFY NOT is_delete AND 1 = row_number() OVER (
        PARTITION BY day, risk_id ORDER BY changed_at DESC NULLS LAST, update_id DESC)
),
day_actions AS (
    SELECT day, source_type, linked_record_id
    FROM days
    JOIN (SELECT *, false AS is_delete FROM issues_actions UNION BY NAME FROM action_updates)
        ON changed_at IS NULL OR changed_at < day
    QUALIFY NOT is_delete AND status != 'Closed' AND due_date < day AND 1 = row_number() OVER (
        PARTITION BY day, action_id ORDER BY changed_at DESC NULLS LAST, update_id DESC)
),
day_records (day, source_type, linked_record_id, business_unit, scores) AS (
    SELECT day, 'Risk', risk_id, business_unit, risk_status != 'Closed' AND residual_score >= 15
    FROM day_risks
    UNION ALL
    SELECT day, 'Control Test', test_id, business_unit, test_result = 'Fail'
    FROM days JOIN control_tests ON recorded_at < day
    LEFT JOIN controls USING (control_id) LEFT JOIN day_risks USING (day, risk_id)
    UNION ALL
    SELECT day, 'Incident PIR', incident_id, business_unit, severity IN ('High', 'Major', 'Critical')
    FROM days JOIN incidents ON recorded_at < day LEFT JOIN applications USING (application_id)
),
scored AS (
    SELECT day, business_unit, source_type AS kind FROM day_records WHERE scores
    UNION ALL
    SELECT day, ifnull(business_unit, 'Enterprise / Audit'), 'Action'
    FROM day_actions LEFT JOIN day_records USING (day, source_type, linked_record_id)
),
measured AS (
    SELECT
        day, business_unit,
        count(*) FILTER (kind = 'Risk') AS high_residual_risks,
        count(*) FILTER (kind = 'Control Test') AS failed_control_tests,
        count(*) FILTER (kind = 'Action') AS overdue_actions,
        count(*) FILTER (kind = 'Incident PIR') AS high_severity_incidents,
        5 * high_residual_risks + failed_control_tests + 4 * overdue_actions
            + 3 * high_severity_incidents AS risk_exposure_score
    FROM days CROSS JOIN (SELECT business_unit FROM applications UNION VALUES ('Enterprise / Audit'))
    LEFT JOIN scored USING (day, business_unit)
    GROUP BY day, business_unit
)
SELECT
    *,
    ['Red', 'Amber', 'Green'][
        ntile(3) OVER (PARTITION BY day ORDER BY risk_exposure_score DESC, business_unit NULLS LAST)
    ] AS executive_rag
FROM measured
