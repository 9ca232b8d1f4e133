-- Gaps, distinct values and spelling variants in every text column.
WITH records (table_name, record) AS (
    SELECT 'applications', to_json(entry) FROM applications AS entry
    UNION ALL SELECT 'risks', to_json(entry) FROM risks AS entry
    UNION ALL SELECT 'controls', to_json(entry) FROM controls AS entry
    UNION ALL SELECT 'control_tests', to_json(entry) FROM control_tests AS entry
    UNION ALL SELECT 'incidents', to_json(entry) FROM incidents AS entry
    UNION ALL SELECT 'issues_actions', to_json(entry) FROM issues_actions AS entry
),
tallies AS (
    SELECT table_name, column_name, record ->> column_name AS value, count(record) AS n
    FROM information_schema.columns LEFT JOIN records USING (table_name)
    WHERE data_type = 'VARCHAR' AND table_name IN
        ('applications', 'risks', 'controls', 'control_tests', 'incidents', 'issues_actions')
    GROUP BY ALL
)
SELECT
    table_name, column_name,
    sum(n)::BIGINT AS row_count,
    sum(if(value IS NULL, n, 0))::BIGINT AS null_count,
    sum(if(value SIMILAR TO ' *', n, 0))::BIGINT AS blank_count,
    count(value) AS distinct_values,
    count(DISTINCT lower(trim(value, ' '))) AS distinct_folded,
    max(length(value))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(if(value IS NULL, 0, n)) AS top_count
FROM tallies
GROUP BY ALL
