-- The overdue backlog of each business unit and source, by ageing band.
-- uses: overdue_actions, action_attribution
SELECT
    business_unit, source_type,
    count(*) AS overdue_actions,
    count(*) FILTER (days_overdue BETWEEN 1 AND 29) AS days_1_29,
    count(*) FILTER (days_overdue BETWEEN 30 AND 59) AS days_30_59,
    count(*) FILTER (days_overdue BETWEEN 60 AND 89) AS days_60_89,
    count(*) FILTER (days_overdue >= 90) AS days_90_plus,
    count(*) FILTER (days_overdue >= 60 AND severity IN ('High', 'Critical')) AS to_escalate,
    max(days_overdue) AS oldest_days
FROM overdue_actions
JOIN (SELECT DISTINCT action_id, business_unit FROM action_attribution) USING (action_id)
GROUP BY ALL
