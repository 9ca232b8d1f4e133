-- The executive summary's totals against the sources. Actions only gain, the rest only lose.
-- uses: executive_summary
WITH sources (measure, source_count) AS (
    SELECT 'high_residual_risks', count(*)
    FROM risks WHERE risk_status != 'Closed' AND residual_score >= 15
    UNION ALL
    SELECT 'failed_control_tests', count(*) FROM control_tests WHERE test_result = 'Fail'
    UNION ALL
    SELECT 'high_severity_incidents', count(*)
    FROM incidents WHERE severity IN ('High', 'Major', 'Critical')
    UNION ALL
    SELECT 'overdue_actions', count(*)
    FROM issues_actions WHERE status != 'Closed' AND due_date < DATE '2026-06-01'
),
reported AS (
    UNPIVOT executive_summary
    ON high_residual_risks, failed_control_tests, high_severity_incidents, overdue_actions
    INTO NAME measure VALUE amount
)
SELECT
    measure, source_count,
    sum(amount)::BIGINT AS reported_count,
    greatest(source_count - reported_count, 0) AS dropped,
    greatest(reported_count - source_count, 0) AS counted_again,
    max(amount) FILTER (business_unit = 'Enterprise / Audit') AS in_fallback
FROM sources JOIN reported USING (measure)
GROUP BY measure, source_count
