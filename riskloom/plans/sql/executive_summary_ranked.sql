-- The scorecard of each business unit, coloured by thirds of exposure.
-- uses: executive_summary
SELECT * REPLACE (
    ['Red', 'Amber', 'Green'][
        ntile(3) OVER (ORDER BY risk_exposure_score DESC, business_unit NULLS LAST)
    ] AS executive_rag
)
FROM executive_summary
