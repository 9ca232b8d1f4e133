-- Every state that a risk has been given, numbered from its snapshot row, which has no time.
SELECT
    *,
    ifnull(NOT is_delete AND risk_status != 'Closed' AND residual_score >= 15, false) AS is_high,
    row_number() OVER (PARTITION BY risk_id ORDER BY changed_at NULLS FIRST, update_id) AS step
FROM (SELECT *, false AS is_delete FROM risks UNION BY NAME FROM risk_updates)
