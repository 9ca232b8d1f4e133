-- Each unit's score and colour now, and once overdue actions that cite a control are moved to it.
-- uses: executive_summary_ranked, control_action_link_repair, overdue_actions
WITH moves AS (
    SELECT business_unit AS destination
    FROM control_action_link_repair SEMI JOIN overdue_actions USING (action_id)
),
moved AS (
    SELECT
        business_unit,
        (SELECT count(*) FROM moves WHERE destination = business_unit)
            - (SELECT count(*) FROM moves WHERE business_unit = 'Enterprise / Audit')
            AS moved_actions,
        risk_exposure_score, executive_rag
    FROM executive_summary_ranked
)
SELECT
    *,
    risk_exposure_score + 4 * moved_actions AS repaired_score,
    ['Red', 'Amber', 'Green'][
        ntile(3) OVER (ORDER BY repaired_score DESC, business_unit NULLS LAST)
    ] AS repaired_rag
FROM moved
