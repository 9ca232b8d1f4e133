-- One current row per incident, with the month in which it opened.
-- uses: current_incidents
SELECT *, date_trunc('month', timezone('UTC', opened_at))::DATE AS opened_month
FROM current_incidents
