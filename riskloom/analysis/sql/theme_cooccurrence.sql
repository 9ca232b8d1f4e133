-- Themes that are often open on the same application, with support and lift.
WITH held AS (
    SELECT DISTINCT application_id, risk_category AS theme
    FROM risks
    WHERE risk_status != 'Closed' AND application_id IS NOT NULL AND risk_category IS NOT NULL
),
shares AS (
    SELECT
        *,
        count(DISTINCT application_id) OVER () AS population,
        count(*) OVER (PARTITION BY theme) / population AS share
    FROM held
),
pairs AS (
    SELECT application_id, a.population, [a.theme, b.theme] AS themes, a.share * b.share AS chance
    FROM shares AS a JOIN shares AS b USING (application_id) WHERE a.theme < b.theme
),
triples AS (
    SELECT application_id, pairs.population, list_append(themes, theme), chance * share
    FROM pairs JOIN shares USING (application_id) WHERE themes[2] < theme
)
SELECT
    themes, count(*) AS application_count, count(*) / population AS support,
    support / max(chance) AS lift
FROM (FROM pairs UNION ALL FROM triples)
GROUP BY themes, population
HAVING count(*) >= greatest(2, 0.01 * population)
