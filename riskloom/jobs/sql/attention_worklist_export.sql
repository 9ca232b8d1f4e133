-- The exported files hold exactly the worklist.
-- uses: attention_items
SELECT * FROM attention_items
