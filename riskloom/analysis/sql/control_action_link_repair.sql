-- Actions that cite a control where a test belongs, with a proposed correction.
SELECT
    action_id, controls.control_id, test_id AS proposed_test_id, test_date AS proposed_test_date,
    ifnull(business_unit, 'Enterprise / Audit') AS business_unit
FROM issues_actions
JOIN controls ON controls.control_id = linked_record_id
LEFT JOIN risks USING (risk_id)
LEFT JOIN applications USING (application_id)
LEFT JOIN control_tests AS weak
    ON weak.control_id = controls.control_id
    AND test_result IN ('Fail', 'Partial') AND test_date <= due_date
WHERE source_type = 'Control Test' AND linked_record_id NOT IN (SELECT test_id FROM control_tests)
QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY test_date DESC, test_id DESC) = 1
