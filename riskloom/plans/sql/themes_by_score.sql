-- Risk themes, numbered from the highest score.
-- uses: risk_themes
SELECT row_number() OVER (ORDER BY theme_risk_score DESC, risk_category NULLS LAST) AS position, *
FROM risk_themes
