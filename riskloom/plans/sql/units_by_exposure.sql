-- Business units, numbered from the most exposed.
-- uses: executive_summary_ranked
SELECT
    row_number() OVER (ORDER BY risk_exposure_score DESC, business_unit NULLS LAST) AS position, *
FROM executive_summary_ranked
