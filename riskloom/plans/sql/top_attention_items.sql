-- The fifty most pressing rows of the worklist.
-- uses: attention_items
SELECT
    row_number() OVER (
        ORDER BY priority_score DESC, item_type, item_id,
            business_unit NULLS LAST, application_name NULLS LAST
    ) AS position,
    *
FROM attention_items
QUALIFY position <= 50
