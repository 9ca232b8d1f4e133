-- Every test row with its business unit, which is null where a link fails.
SELECT control_tests.*, business_unit
FROM control_tests
LEFT JOIN controls USING (control_id)
LEFT JOIN risks USING (risk_id)
LEFT JOIN applications USING (application_id)
