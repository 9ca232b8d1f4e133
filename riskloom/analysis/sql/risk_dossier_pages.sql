-- The risk dossiers in pages of a hundred entries, controls first.
-- uses: risk_dossier
SELECT
    risk_id, page, residual_score,
    control_list[100 * page - 99 : 100 * page] AS control_list,
    action_list[greatest(100 * page - 99 - skipped, 1) : greatest(100 * page - skipped, 0)]
        AS action_list
FROM (
    SELECT
        *,
        len(control_list) AS skipped,
        unnest(generate_series(1, greatest(1, (skipped + len(action_list) + 99) // 100))) AS page
    FROM risk_dossier
)
