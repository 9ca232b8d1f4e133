-- Test and incident ids that are logged more than once. Brackets make null a value of its own.
WITH repeats AS (
    SELECT
        'control_tests' AS table_name, test_id AS record_id, count(*) AS row_count,
        count(DISTINCT entry) AS distinct_rows,
        [
            if(count(DISTINCT [control_id]) > 1, 'control_id', NULL),
            if(count(DISTINCT [test_result]) > 1, 'test_result', NULL),
            if(count(DISTINCT [failed_samples]) > 1, 'failed_samples', NULL),
            if(count(DISTINCT [test_date]) > 1, 'test_date', NULL),
            if(count(DISTINCT [recorded_at]) > 1, 'recorded_at', NULL)
        ] AS names
    FROM control_tests AS entry GROUP BY test_id
    UNION ALL
    SELECT
        'incidents', incident_id, count(*), count(DISTINCT entry),
        [
            if(count(DISTINCT [application_id]) > 1, 'application_id', NULL),
            if(count(DISTINCT [severity]) > 1, 'severity', NULL),
            if(count(DISTINCT [sla_breached]) > 1, 'sla_breached', NULL),
            if(count(DISTINCT [opened_at]) > 1, 'opened_at', NULL),
            if(count(DISTINCT [resolved_at]) > 1, 'resolved_at', NULL),
            if(count(DISTINCT [recorded_at]) > 1, 'recorded_at', NULL)
        ]
    FROM incidents AS entry GROUP BY incident_id
)
SELECT * EXCLUDE (names), [name FOR name IN names IF name IS NOT NULL] AS differing_columns
FROM repeats
WHERE row_count > 1
