-- The control of every test row per unit and period: what the coverage sketches summarise.
-- uses: placed_tests
SELECT business_unit, period, list(control_id) AS controls
FROM (
    SELECT *, unnest(['all', year(test_date) || '-Q' || quarter(test_date)]) AS period
    FROM placed_tests WHERE control_id IS NOT NULL AND test_date IS NOT NULL
)
GROUP BY ALL
