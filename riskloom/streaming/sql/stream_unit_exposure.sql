-- The scorecard once every test and incident has arrived.
-- uses: executive_summary_ranked
SELECT
    business_unit, high_residual_risks, failed_control_tests, overdue_actions,
    high_severity_incidents, risk_exposure_score, executive_rag
FROM executive_summary_ranked
