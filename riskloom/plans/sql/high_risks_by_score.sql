-- All open high risks, numbered from the worst.
-- uses: high_residual_risks
SELECT row_number() OVER (ORDER BY residual_score DESC, risk_id) AS position, *
FROM high_residual_risks
