-- The business unit and application behind every action.
-- uses: action_applications
SELECT
    action_id, source_type, linked_record_id, status, due_date,
    ifnull(business_unit, 'Enterprise / Audit') AS business_unit,
    ifnull(application_name, 'Not application-specific') AS application_name
FROM action_applications LEFT JOIN applications USING (application_id)
