-- Every resolution time per unit and severity, in order: what the percentiles are drawn from.
SELECT
    business_unit, severity,
    list_sort(list((epoch_us(resolved_at) - epoch_us(opened_at)) // 1000000)) AS seconds
FROM incidents LEFT JOIN applications USING (application_id)
WHERE resolved_at >= opened_at
GROUP BY ALL
