-- The size and digest of each page's payload, and the page whose record holds it.
SELECT
    page_id, payload_bytes, payload_digest,
    if(original = page_id, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM (
    SELECT
        page_id,
        strlen(ifnull(html, '')) AS payload_bytes,
        sha1(ifnull(html, '')) AS payload_digest,
        if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS original
    FROM pages
)
