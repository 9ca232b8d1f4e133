-- Each unit's live and archived log rows, beside the score that the whole logs give.
-- uses: executive_summary
WITH entries (source_type, linked_record_id, dated, application_id) AS (
    SELECT 'Control Test', test_id, test_date, application_id
    FROM control_tests LEFT JOIN controls USING (control_id) LEFT JOIN risks USING (risk_id)
    UNION ALL
    SELECT 'Incident PIR', incident_id, opened_at::DATE, application_id FROM incidents
),
shelved AS (
    SELECT
        business_unit AS unit,
        source_type = 'Control Test' AS is_test,
        cited IS NULL AND bool_and(ifnull(dated < DATE '2025-06-01', false))
            OVER (PARTITION BY source_type, linked_record_id) AS archived
    FROM entries
    LEFT JOIN applications USING (application_id)
    LEFT JOIN (
        SELECT DISTINCT source_type, linked_record_id, true AS cited
        FROM issues_actions WHERE status != 'Closed'
    ) USING (source_type, linked_record_id)
)
SELECT
    business_unit,
    count(*) FILTER (is_test AND NOT archived) AS live_tests,
    count(*) FILTER (is_test AND archived) AS archived_tests,
    count(*) FILTER (NOT is_test AND NOT archived) AS live_incidents,
    count(*) FILTER (NOT is_test AND archived) AS archived_incidents,
    risk_exposure_score
FROM (SELECT business_unit, risk_exposure_score FROM executive_summary UNION VALUES (NULL, 0))
LEFT JOIN shelved ON unit IS NOT DISTINCT FROM business_unit
GROUP BY ALL
