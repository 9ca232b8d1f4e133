-- Actions whose deadlines have been extended, and by how much.
WITH dates AS (
    SELECT *, lag(due_date) OVER history AS replaced, row_number() OVER history AS step
    FROM (FROM issues_actions UNION BY NAME FROM action_updates WHERE NOT is_delete)
    WHERE due_date IS NOT NULL
    WINDOW history AS (PARTITION BY action_id ORDER BY changed_at NULLS FIRST, update_id)
)
SELECT
    action_id,
    arg_min(due_date, step) AS first_due_date,
    arg_max(due_date, step) AS last_due_date,
    count(*) FILTER (due_date > replaced) AS extensions,
    (sum(due_date - replaced) FILTER (due_date > replaced))::BIGINT AS days_extended,
    count(*) FILTER (due_date > replaced AND timezone('UTC', changed_at)::DATE > replaced)
        AS extensions_when_late
FROM dates
GROUP BY action_id
HAVING extensions > 0
