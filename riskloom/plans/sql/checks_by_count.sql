-- Data quality rules, numbered from the most breached.
-- uses: data_quality_checks
SELECT row_number() OVER (ORDER BY issue_count DESC, issue_type) AS position, *
FROM data_quality_checks
