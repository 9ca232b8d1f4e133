-- The entry of each incident that was recorded last, and how many entries it has.
SELECT *, count(*) OVER (PARTITION BY incident_id) AS entries
FROM incidents
QUALIFY row_number() OVER (
    PARTITION BY incident_id
    ORDER BY recorded_at DESC, application_id DESC NULLS LAST, severity DESC NULLS LAST,
        sla_breached DESC NULLS LAST, opened_at DESC NULLS LAST, resolved_at DESC NULLS LAST
) = 1
