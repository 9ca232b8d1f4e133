-- How risks moved between ratings since the snapshot.
-- uses: updated_risks
WITH rated AS (
    SELECT side, risk_id, if(
        risk_status != 'Closed',
        ['Low', 'Medium', 'High', 'Critical'][
            1 + len([edge FOR edge IN [8, 15, 20] IF edge <= residual_score])
        ],
        'Closed'
    ) AS state
    FROM (
        SELECT 'old' AS side, * FROM risks UNION BY NAME SELECT 'new' AS side, * FROM updated_risks
    )
),
moves AS (
    SELECT
        ifnull(max(state) FILTER (side = 'old'), 'Absent') AS old_state,
        ifnull(max(state) FILTER (side = 'new'), 'Absent') AS new_state
    FROM (FROM rated UNION BY NAME SELECT risk_id FROM risk_updates)
    GROUP BY risk_id
)
SELECT
    *, count(*) AS risk_count, count(*) / sum(count(*)) OVER (PARTITION BY old_state) AS share
FROM moves
GROUP BY old_state, new_state
