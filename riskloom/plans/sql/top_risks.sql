-- The twenty highest residual scores.
-- uses: risk_base
SELECT row_number() OVER (ORDER BY residual_score DESC NULLS LAST, risk_id) AS position, *
FROM risk_base
QUALIFY position <= 20
