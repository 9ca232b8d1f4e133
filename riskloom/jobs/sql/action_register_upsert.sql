-- The action register after all updates.
SELECT * EXCLUDE (is_delete, changed_at, recorded_at) RENAME (update_id AS last_update_id)
FROM (FROM issues_actions UNION ALL BY NAME FROM action_updates)
QUALIFY is_delete IS NOT TRUE AND 1 = row_number() OVER (
    PARTITION BY action_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
)
