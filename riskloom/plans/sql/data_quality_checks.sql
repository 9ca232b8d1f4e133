-- How many records break each ownership and coverage rule.
-- uses: data_quality_offenders
SELECT issue_type, source_table, count(record_id) AS issue_count, severity, why_it_matters
FROM (VALUES
    ('Risks missing owner', 'Risks', 'High',
     'Nobody can be asked to treat or accept a risk that nobody owns.'),
    ('Controls missing owner', 'Controls', 'High',
     'An unowned control can stop running without anyone noticing.'),
    ('Critical applications missing technology owner', 'Applications', 'High',
     'When such a system fails, there is no named person to restore it.'),
    ('High residual risks without linked controls', 'Risks / Controls', 'Critical',
     'Nothing on record stands between the business and these risks.'),
    ('Overdue actions without owner', 'Issues_Actions', 'High',
     'Late work cannot be chased until it has been given to someone.')
) AS rules (issue_type, source_table, severity, why_it_matters)
LEFT JOIN data_quality_offenders USING (issue_type, severity)
GROUP BY ALL
