-- The risk register after all updates.
-- uses: risk_states
SELECT * FROM risk_states QUALIFY step = max(step) OVER (PARTITION BY risk_id) AND NOT is_delete
