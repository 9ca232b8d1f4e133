-- How many links between the tables are null or lead nowhere.
WITH kinds (child_table, parent_table, source_type) AS (VALUES
    ('risks', 'applications', NULL),
    ('controls', 'risks', NULL),
    ('control_tests', 'controls', NULL),
    ('incidents', 'applications', NULL),
    ('issues_actions', 'risks', 'Risk'),
    ('issues_actions', 'control_tests', 'Control Test'),
    ('issues_actions', 'incidents', 'Incident PIR')
),
links (child_table, parent_table, id) AS (
    SELECT 'risks', 'applications', application_id FROM risks
    UNION ALL SELECT 'controls', 'risks', risk_id FROM controls
    UNION ALL SELECT 'control_tests', 'controls', control_id FROM control_tests
    UNION ALL SELECT 'incidents', 'applications', application_id FROM incidents
    UNION ALL
    SELECT child_table, parent_table, linked_record_id
    FROM issues_actions JOIN kinds USING (source_type)
),
parents (parent_table, id) AS (
    SELECT 'applications', application_id FROM applications
    UNION SELECT 'risks', risk_id FROM risks
    UNION SELECT 'controls', control_id FROM controls
    UNION SELECT 'control_tests', test_id FROM control_tests
    UNION SELECT 'incidents', incident_id FROM incidents
)
SELECT
    child_table, parent_table,
    count(links.child_table) AS child_rows,
    count(links.child_table) - count(links.id) AS null_links,
    count(parents.id) AS matched_links,
    count(links.id) - count(parents.id) AS dangling_links,
    count(DISTINCT links.id) - count(DISTINCT parents.id) AS missing_ids
FROM kinds LEFT JOIN links USING (child_table, parent_table)
LEFT JOIN parents USING (parent_table, id)
GROUP BY ALL
