-- The five most pressing risks, controls and actions of each business unit.
-- uses: attention_items
SELECT
    business_unit, item_type,
    (row_number() OVER (kind ORDER BY priority_score DESC, item_id))::INT AS position,
    item_id, owner, priority_score, recommended_action,
    count(*) OVER kind AS items_in_group
FROM (SELECT DISTINCT * EXCLUDE (application_name) FROM attention_items)
WINDOW kind AS (PARTITION BY business_unit, item_type)
QUALIFY position <= 5
