-- Groups of applications that a chain of shared owners ties together.
WITH RECURSIVE owned AS (
    SELECT
        application_id,
        nullif(lower(trim(unnest([business_owner, technology_owner]), ' ')), '') AS owner
    FROM applications
),
reach (application_id, reached) AS (
    SELECT application_id, application_id FROM applications
    UNION
    SELECT reach.application_id, there.application_id
    FROM reach
    JOIN owned AS here ON here.application_id = reached
    JOIN owned AS there ON there.owner = here.owner
)
SELECT
    reach.application_id, min(reached) AS cluster_id, count(*) AS cluster_size,
    count(*) FILTER (criticality = 'Critical') AS critical_applications
FROM reach JOIN applications ON applications.application_id = reached
GROUP BY ALL
