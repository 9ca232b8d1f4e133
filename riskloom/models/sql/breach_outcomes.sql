-- The incidents that the breach model scores, with their true outcome.
-- uses: current_incidents
SELECT incident_id, sla_breached
FROM current_incidents
WHERE timezone('UTC', opened_at) >= '2026-03-01'
