-- Actions raised, reopened, closed and removed each week, and the backlog left.
WITH states AS (
    SELECT
        date_trunc('week', timezone('UTC', changed_at))::DATE AS week_start,
        if(is_delete, NULL, ifnull(status != 'Closed', false)) AS is_open,
        lag(is_open) OVER (PARTITION BY action_id ORDER BY changed_at NULLS FIRST, update_id)
            AS was_open
    FROM (FROM issues_actions UNION BY NAME FROM action_updates)
),
weeks AS (
    SELECT
        week_start,
        count(*) FILTER (was_open IS NULL AND is_open) AS raised,
        count(*) FILTER (NOT was_open AND is_open) AS reopened,
        count(*) FILTER (was_open AND NOT is_open) AS closed,
        count(*) FILTER (was_open AND is_open IS NULL) AS removed
    FROM states WHERE week_start IS NOT NULL GROUP BY ALL
)
SELECT
    *,
    (SELECT count(*) FROM issues_actions WHERE status != 'Closed')
        + (sum(raised + reopened - closed - removed) OVER (ORDER BY week_start))::BIGINT
        AS open_at_end
FROM weeks
