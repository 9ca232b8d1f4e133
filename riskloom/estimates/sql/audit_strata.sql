-- The distinct tests of each stratum: what the audit sample is drawn from.
-- uses: placed_tests
SELECT business_unit, test_result, list(DISTINCT test_id) AS tests
FROM placed_tests
WHERE test_result IN ('Pass', 'Fail', 'Partial') AND business_unit IS NOT NULL
GROUP BY ALL
