-- The size of each published view.
-- uses: risk_base, control_effectiveness, high_residual_risks, overdue_actions, risk_themes
-- uses: executive_summary, executive_summary_ranked, data_quality_checks, attention_items
SELECT 'vw_RiskBase' AS view_name, count(*) AS row_count, 20 AS column_count FROM risk_base
UNION ALL SELECT 'vw_ControlEffectiveness', count(*), 21 FROM control_effectiveness
UNION ALL SELECT 'vw_HighResidualDataRisks', count(*), 17 FROM high_residual_risks
UNION ALL SELECT 'vw_OverdueRemediationActions', count(*), 12 FROM overdue_actions
UNION ALL SELECT 'vw_DataRiskThemes', count(*), 11 FROM risk_themes
UNION ALL SELECT 'vw_ExecutiveRiskSummary', count(*), 15 FROM executive_summary
UNION ALL SELECT 'vw_ExecutiveRiskSummary_Final', count(*), 15 FROM executive_summary_ranked
UNION ALL SELECT 'vw_DataQualityChecks', count(*), 5 FROM data_quality_checks
UNION ALL SELECT 'vw_ManagementAttentionItems', count(*), 9 FROM attention_items
