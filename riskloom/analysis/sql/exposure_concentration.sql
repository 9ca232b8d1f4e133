-- Applications by falling exposure, with the share of the total reached at each.
-- uses: application_scorecard
SELECT
    * EXCLUDE (total),
    cumulative_score / nullif(total, 0) AS cumulative_share,
    cumulative_score - risk_exposure_score < 0.8 * total AS in_top_80
FROM (
    SELECT
        application_id, risk_exposure_score,
        row_number() OVER league AS position,
        (sum(risk_exposure_score) OVER league)::BIGINT AS cumulative_score,
        (sum(risk_exposure_score) OVER ())::BIGINT AS total
    FROM application_scorecard
    WINDOW league AS (ORDER BY risk_exposure_score DESC, application_id)
)
