-- Each benchmark item's twenty best documents by integer BM25, from a join of all their terms.
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT 'item', item_id, text FROM benchmark
),
terms AS (
    SELECT side, id, term, count(*) AS tf
    FROM (
        SELECT side, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
),
held AS (
    SELECT
        id AS doc_id,
        term,
        tf,
        sum(tf) OVER (PARTITION BY id) AS own_terms,
        count(*) OVER (PARTITION BY term) AS df,
        count(DISTINCT id) OVER () AS corpus_documents,
        sum(tf) OVER () AS corpus_terms
    FROM terms
    WHERE side = 'document'
),
scores AS (
    SELECT
        asked.id AS item_id,
        doc_id,
        sum(
            asked.tf
            * floor(1000 * ln((2 * corpus_documents + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * held.tf
                // (1000 * held.tf + 12 * (75 + 25 * own_terms * corpus_documents // corpus_terms)))
        )::BIGINT AS score
    FROM terms AS asked JOIN held USING (term)
    WHERE asked.side = 'item'
    GROUP BY ALL
)
SELECT
    item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id,
    score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
