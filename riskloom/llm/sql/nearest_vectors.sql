-- The ten highest integer inner products of every hundredth vector, by scoring all pairs.
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT
        asked.vec_id AS query_id,
        found.vec_id,
        ifnull(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.vector, found.vector)]), 0)
            ::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id != found.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 10
