-- How well controls cover each open high risk.
-- uses: control_effectiveness
SELECT
    risk_id, residual_score,
    count(control_id) AS total_controls,
    count(control_id) FILTER (control_status IS DISTINCT FROM 'Retired') AS live_controls,
    count(control_id) FILTER (
        control_status IS DISTINCT FROM 'Retired' AND judged.control_effectiveness = 'Effective'
    ) AS effective_controls,
    ['No control', 'Retired only', 'No effective control', 'Covered'][
        1 + sign(total_controls) + sign(live_controls) + sign(effective_controls)
    ] AS cover
FROM risks LEFT JOIN control_effectiveness AS judged USING (risk_id)
WHERE risk_status != 'Closed' AND residual_score >= 15
GROUP BY risk_id, residual_score
