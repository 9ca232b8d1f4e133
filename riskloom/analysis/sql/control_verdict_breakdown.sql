-- The mix of control verdicts for each theme and kind of control.
-- uses: control_effectiveness
SELECT
    risk_category, control_type, key_control,
    count(*) AS total_controls,
    count(*) FILTER (judged.control_effectiveness = 'Effective') AS effective,
    count(*) FILTER (judged.control_effectiveness = 'Needs Attention') AS needs_attention,
    count(*) FILTER (judged.control_effectiveness = 'Ineffective') AS ineffective,
    count(*) FILTER (judged.control_effectiveness = 'Not Tested') AS not_tested,
    sum(failed_samples)::BIGINT AS failed_samples,
    ((sum(20000 * passed_tests + total_tests) // nullif(2 * sum(total_tests), 0))::BIGINT * 0.01)
        ::DECIMAL(5, 2) AS pass_rate_pct
FROM control_effectiveness AS judged
GROUP BY ALL
