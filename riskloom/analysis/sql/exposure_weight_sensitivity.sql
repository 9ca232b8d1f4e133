-- Each unit's positions and colours over 81 sets of weights.
-- uses: executive_summary
WITH scenarios AS (
    SELECT [4 + n % 3, n // 3 % 3, 3 + n // 9 % 3, 2 + n // 27] AS weights, *
    FROM (SELECT *, unnest(range(81)) AS n FROM executive_summary)
),
ranked AS (
    SELECT business_unit, weights, row_number() OVER league AS place, ntile(3) OVER league AS third
    FROM scenarios
    WINDOW league AS (
        PARTITION BY n
        ORDER BY weights[1] * high_residual_risks + weights[2] * failed_control_tests
            + weights[3] * overdue_actions + weights[4] * high_severity_incidents DESC,
            business_unit NULLS LAST
    )
)
SELECT
    business_unit,
    max(place) FILTER (weights = [5, 1, 4, 3]) AS base_position,
    min(place) AS best_position,
    max(place) AS worst_position,
    (count(*) FILTER (third = 1))::INT AS red_scenarios,
    (count(*) FILTER (third = 2))::INT AS amber_scenarios,
    (count(*) FILTER (third = 3))::INT AS green_scenarios
FROM ranked
GROUP BY ALL
