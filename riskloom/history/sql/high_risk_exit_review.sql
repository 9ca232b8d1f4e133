-- Each exit of a high risk, paired with every test and action state that came before it.
-- uses: risk_states
WITH exits AS (
    SELECT
        now.update_id,
        risk_id,
        now.changed_at,
        CASE
            WHEN now.is_delete THEN 'deleted'
            WHEN now.risk_status != 'Closed' THEN 'rescored'
            ELSE 'closed'
        END AS exit_type,
        earlier.residual_score AS previous_score
    FROM risk_states AS now JOIN risk_states AS earlier USING (risk_id)
    WHERE now.step = earlier.step + 1 AND earlier.is_high AND NOT now.is_high
),
condemned AS (
    SELECT update_id, control_id
    FROM exits JOIN controls USING (risk_id) JOIN control_tests USING (control_id)
    WHERE test_result = 'Fail' AND recorded_at < changed_at
    GROUP BY ALL HAVING count(*) >= 2
),
action_states AS (
    SELECT
        *,
        lead(changed_at) OVER (PARTITION BY action_id ORDER BY changed_at NULLS FIRST, update_id)
            AS replaced_at
    FROM (SELECT *, false AS is_delete FROM issues_actions UNION BY NAME FROM action_updates)
),
unfinished AS (
    SELECT exits.update_id
    FROM exits JOIN action_states AS state ON linked_record_id = risk_id
    WHERE source_type = 'Risk' AND status != 'Closed' AND NOT is_delete
        AND ifnull(state.changed_at < exits.changed_at, true)
        AND ifnull(replaced_at >= exits.changed_at, true)
),
counted AS (
    SELECT
        *,
        (SELECT count(*) FROM condemned WHERE update_id = exits.update_id) AS ineffective_controls,
        (SELECT count(*) FROM unfinished WHERE update_id = exits.update_id) AS open_actions
    FROM exits
)
SELECT *, ineffective_controls + open_actions > 0 AS needs_review FROM counted
