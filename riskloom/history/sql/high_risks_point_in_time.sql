-- Each unit's high risks at past month ends, as they were and as they were known.
-- uses: risk_states
WITH made AS (
    FROM (
        SELECT *, unnest([DATE '2026-07-01', DATE '2026-08-01', DATE '2026-09-01']) AS as_of
        FROM risk_states
    )
    WHERE ifnull(timezone('UTC', changed_at) < as_of, true)
),
standing AS (
    SELECT 'actual' AS kind, * FROM made
    QUALIFY step = max(step) OVER (PARTITION BY risk_id, as_of)
    UNION ALL
    SELECT 'known', * FROM made WHERE ifnull(timezone('UTC', recorded_at) < as_of, true)
    QUALIFY step = max(step) OVER (PARTITION BY risk_id, as_of)
)
SELECT
    as_of, business_unit,
    count(*) FILTER (kind = 'actual') AS actual_high_risks,
    count(*) FILTER (kind = 'known') AS known_high_risks
FROM standing LEFT JOIN applications USING (application_id)
WHERE is_high
GROUP BY ALL
