-- Each high risk score with the changes to the risk's actions in the following 168 hours.
-- uses: risk_states
WITH work AS (SELECT DISTINCT * FROM action_updates WHERE source_type = 'Risk' AND NOT is_delete)
SELECT
    signal.update_id, signal.risk_id, signal.changed_at,
    count(work.update_id) AS responses, min(work.changed_at) AS first_response_at
FROM risk_states AS signal LEFT JOIN work
    ON linked_record_id = signal.risk_id
    AND work.changed_at BETWEEN signal.changed_at AND signal.changed_at + INTERVAL 168 HOURS
WHERE signal.is_high AND signal.update_id IS NOT NULL
GROUP BY ALL
