-- Dated versions of every risk's score, status and owner.
-- uses: risk_states
WITH moments AS (
    SELECT *, if(is_delete, NULL, to_json((residual_score, risk_status, risk_owner))::TEXT) AS state
    FROM risk_states QUALIFY step = max(step) OVER (PARTITION BY risk_id, changed_at)
),
turns AS (
    FROM moments QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY risk_id ORDER BY step)
)
SELECT
    risk_id, (count(state) OVER history)::INT AS version_no,
    residual_score, risk_status, risk_owner,
    changed_at AS valid_from, lead(changed_at) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM turns
WINDOW history AS (PARTITION BY risk_id ORDER BY step)
QUALIFY NOT is_delete
