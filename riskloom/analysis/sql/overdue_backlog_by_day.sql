-- Each unit's backlog day by day, supposing that no open action gets closed.
-- uses: action_attribution
SELECT
    business_unit, day,
    count(*) FILTER (due_date < day) AS overdue_actions,
    count(*) FILTER (day - due_date = 1) AS newly_overdue,
    count(*) FILTER (day - due_date >= 90) AS overdue_90_plus
FROM (
    SELECT
        *,
        unnest(generate_series(DATE '2026-01-01', DATE '2026-08-31', INTERVAL 1 DAY))::DATE AS day
    FROM (
        SELECT DISTINCT action_id, business_unit, due_date
        FROM action_attribution WHERE status != 'Closed'
    )
)
GROUP BY ALL
