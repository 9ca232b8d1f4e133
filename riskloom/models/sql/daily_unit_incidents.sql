-- The true daily counts that the forecast is judged against.
SELECT
    business_unit, timezone('UTC', opened_at)::DATE AS day, count(DISTINCT incident_id) AS incidents
FROM incidents JOIN applications USING (application_id)
GROUP BY ALL
