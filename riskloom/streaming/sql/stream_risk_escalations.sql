-- The changes that turn a risk into an open high one.
-- uses: risk_states
SELECT
    now.update_id, now.risk_id, now.changed_at,
    if(was.is_delete, NULL, was.residual_score) AS previous_score, now.residual_score
FROM risk_states AS now
LEFT JOIN risk_states AS was ON was.risk_id = now.risk_id AND was.step = now.step - 1
WHERE now.update_id IS NOT NULL AND now.is_high AND was.is_high IS NOT TRUE
