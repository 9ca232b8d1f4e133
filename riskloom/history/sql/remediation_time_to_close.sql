-- The Kaplan-Meier curve of each severity's newly raised actions.
WITH states AS (
    SELECT
        *,
        timezone('UTC', changed_at)::DATE AS day,
        if(is_delete, NULL, ifnull(status != 'Closed', false)) AS is_open,
        lag(is_open) OVER history AS was_open,
        row_number() OVER history AS step
    FROM (FROM issues_actions UNION BY NAME FROM action_updates)
    WINDOW history AS (PARTITION BY action_id ORDER BY changed_at NULLS FIRST, update_id)
),
spells AS (
    SELECT
        raised.severity,
        ifnull(ended.day, (SELECT max(day) FROM states)) - raised.day AS days_open,
        ended.is_open IS NOT NULL AS is_closed
    FROM states AS raised LEFT JOIN (FROM states WHERE is_open IS NOT true) AS ended
        ON ended.action_id = raised.action_id AND ended.step > raised.step
    WHERE raised.is_open AND raised.was_open IS NULL AND raised.update_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY raised.update_id ORDER BY ended.step) = 1
),
days AS (
    SELECT
        severity,
        days_open::INT AS days_open,
        (sum(count(*)) OVER (PARTITION BY severity ORDER BY days_open DESC))::BIGINT AS at_risk,
        count(*) FILTER (is_closed) AS closed,
        count(*) FILTER (NOT is_closed) AS censored
    FROM spells GROUP BY severity, days_open
)
SELECT
    *,
    product(1 - closed / at_risk) OVER (PARTITION BY severity ORDER BY days_open)
        AS share_still_open
FROM days
