-- Whether each open action was really closed by a later update.
SELECT
    action_id,
    action_id IN (SELECT action_id FROM action_updates WHERE NOT is_delete AND status = 'Closed')
        AS was_closed
FROM issues_actions
WHERE status != 'Closed'
